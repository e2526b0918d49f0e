"""DataFrame operators. Each returns a lazy DataFrame or Column; none collects fact rows."""
