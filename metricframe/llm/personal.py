"""Personal data: patterns for direct identifiers, and terms that give them away.

Direct identifiers (mail and network addresses, card and phone numbers) are found by pattern. Other
words can still reveal whom a text is about: a term found in an identifier's texts, but hardly
anywhere else, says as much as the identifier. Co-occurrence in whole texts measures this. With N
texts, the information that term t gives about entity e is log(N * p(e | t) / n(e)); if it reaches a
share DISCLOSURE of the entity's own information, log(N / n(e)), the term may be personal. It is treated so in
all texts with the entity unless chance explains the find: every text has some rare words, and being rare
together once says little where most texts have words found nowhere else. Copies count as one text.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricframe.llm.common import let, stored, text_id

#: Patterns by kind. Possessive runs, each tried from its start only, keep long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Four numbers of at most 255.
_OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
#: A term: a word of three letters or more.
_TERM = r"\p{L}{3,}+"
#: Share of an entity's information that a term may give away.
DISCLOSURE = 0.8
#: Terms as rare that chance alone may put into an entity's texts as often.
CHANCE = 0.05


def located(text: Column, pattern: str) -> Column:
    """All matches as an array of (start, end, value); code points, end exclusive.

    The text between matches gives their places: each match starts after all that came before it.
    """
    def placed(values: Column) -> Column:
        def walk(gaps: Column) -> Column:
            def add(state: Column, i: Column) -> Column:
                start = state["at"] + F.length(F.get(gaps, i))
                end = start + F.length(F.get(values, i))
                found = F.struct(start.alias("start"), end.alias("end"), F.get(values, i).alias("value"))
                return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

            empty = F.struct(F.lit(0).alias("at"), none.alias("found"))
            return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), empty, add)["found"]

        return F.when(F.size(values) > 0, let(F.split(text, pattern, -1), walk)).otherwise(none)

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double, less 9 above 9."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(_OCTETS),
            "card": F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(F.lit(False)),
            "phone": F.length(digits).between(10, 15)}[kind]


def identifiers(text: Column) -> Column:
    """Direct identifiers in a text (null: none), by start and then kind: array of (start, rank, end, kind, value)."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(located(F.coalesce(text, F.lit("")), PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                                                     F.lit(kind).alias("kind"), m["value"].alias("value")))

    found = [of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)]
    return F.sort_array(F.concat(*found))


def _share(both: Column, n_term: Column) -> Column:
    """How surely a term means an entity: p(e | t) less one standard error (Wilson's lower bound).

    It holds for any count: 1 of 1 gives 0.5, 2 of 2 gives 0.67, 1 of 5 gives 0.08.
    """
    return (both + 0.5 - F.sqrt(both * (1 - both / n_term) + 0.25)) / (n_term + 1)


def _tells(both: Column, n_term: Column, n_entity: Column, n: Column) -> Column:
    return (n > n_entity) & (F.log(_share(both, n_term) * n / n_entity) >= DISCLOSURE * F.log(n / n_entity))


def _by_chance(both: Column, n_term: Column, as_rare: Column, part: Column) -> Column:
    """How many terms chance puts into at least ``both`` texts of an entity, at most.

    ``as_rare`` terms are found in up to ``n_term`` texts each; ``part`` is the share of all text that the entity's texts make up.
    This is Chernoff's bound on a binomial tail.
    """
    p = F.least(both / n_term, F.lit(1.0))
    beyond = F.when(p < 1, (1 - p) * F.log((1 - p) / (1 - part))).otherwise(0.0)
    return F.when(p > part, as_rare * F.exp(-n_term * (p * F.log(p / part) + beyond))).otherwise(as_rare)


def _places(texts: DataFrame) -> DataFrame:
    """Every term of ``texts`` (id, crc, text, spans) outside the spans: id, crc, term, start, end."""
    blanks = F.transform(replacements(F.col("spans")), lambda e: F.struct(
        e["start"].alias("start"), e["end"].alias("end"), F.repeat(F.lit(" "), e["end"] - e["start"]).alias("new")))
    rest = texts.select("id", "crc", let(blanks, lambda e: replaced(F.col("text"), e)).alias("rest"))
    pieces = F.arrays_zip(F.split("rest", _TERM, -1).alias("gap"), F.regexp_extract_all("rest", F.lit(_TERM), F.lit(0)).alias("word"))
    so_far = Window.partitionBy("id", "crc").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (rest.select("id", "crc", F.posexplode(pieces).alias("pos", "p")).select("id", "crc", "pos", "p.*").filter(F.col("word").isNotNull())
                .withColumn("end", F.sum(F.length("gap") + F.length("word")).over(so_far).cast("int"))
                .select("id", "crc", F.lower("word").alias("term"), (F.col("end") - F.length("word")).alias("start"), "end"))


def _spread(docs: DataFrame, text: Column, repeated: DataFrame) -> DataFrame:
    """In how many different texts each term is found, and how many terms are found in no more (rounded up to a power of two): term, n_term, as_rare.

    ``repeated`` has the number of copies of texts found more than once; each of n copies counts as 1 / n, so that terms are summed in
    the tasks before they are moved.
    """
    terms = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0)), F.lower))
    own = docs.select(text_id(text).alias("id"), text.alias("text")).join(repeated, "id", "left").select((1 / F.coalesce("copies", F.lit(1))).alias("part"), F.explode(terms).alias("term"))
    counted = stored(own.groupBy("term").agg(F.greatest(F.round(F.sum("part")).cast("long"), F.lit(1)).alias("n_term")), "personal-words")
    level = F.ceil(F.log2("n_term")).alias("level")
    upto = Window.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # 64 rows at most
    levels = counted.groupBy(level).agg(F.count("*").alias("terms")).select("level", F.sum("terms").over(upto).alias("as_rare"))
    return counted.withColumn("level", level).join(F.broadcast(levels), "level").drop("level")


def located_identifiers(docs: DataFrame, text_col: str = "text", keep: tuple[Column, ...] = ()) -> DataFrame:
    """Every row's direct identifiers, found once and stored: the columns ``keep``, id, crc (both of the text), spans and,
    where there are any, the text itself."""
    text = F.col(text_col)
    spans = docs.select(*keep, text_id(text).alias("id"), F.crc32(text).alias("crc"), text.alias("_text"), identifiers(text).alias("spans"))
    return stored(spans.withColumn("_text", F.when(F.size("spans") > 0, F.col("_text"))), "personal-identifiers")


def disclosing(docs: DataFrame, located: DataFrame, text_col: str = "text") -> DataFrame:
    """Terms that give an identifier away, wherever they stand in its texts: id, crc and terms.

    ``located`` comes from :func:`located_identifiers`. ``terms`` are spans (start, rank, end, kind, value). Texts without such
    terms have no row. Entities found in the same texts have the same counts, and so have terms; each such set is counted as
    one, so a long list of addresses isn't paired with every word around it. Texts without identifiers
    aren't moved between tasks, unless so many texts are repeated that their list is too long to send to every task.
    """
    found = located.filter(F.size("spans") > 0)
    texts = stored(found.groupBy("id", "crc").agg(F.any_value(F.struct(F.col("_text").alias("text"), "spans")).alias("t")).select("id", "crc", "t.*"), "personal-texts")
    places = stored(_places(texts), "personal-places")
    copies = stored(located.groupBy("id").agg(F.count("*").alias("copies")), "personal-copies")
    spread = _spread(docs, F.col(text_col), stored(copies.filter("copies > 1"), "personal-repeated"))
    words = places.select("id", "term").distinct()
    sizes = words.groupBy("id").agg(F.count("*").alias("words"))

    held = texts.select("id", F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity"))
    entities = held.join(sizes, "id").groupBy("entity").agg(F.count("*").alias("n_entity"), F.bit_xor("id").alias("e"), F.sum("words").alias("words"))
    entities = stored(held.join(entities, "entity").select("id", "e", "n_entity", "words").distinct(), "personal-entities")

    # Terms too common to tell anything about even the most frequent entity are left out early.
    size = (copies.agg(F.count("*").alias("n")).crossJoin(entities.agg(F.max("n_entity").alias("most")))
                   .crossJoin(spread.agg(F.sum("n_term").alias("all_words"))))
    terms = words.groupBy("term").agg(F.count("*").alias("n_here"), F.bit_xor("id").alias("t")).join(spread, "term")
    terms = terms.withColumn("n_term", F.greatest("n_term", "n_here")).crossJoin(F.broadcast(size))
    terms = terms.filter(_share(F.least("n_term", "most"), F.col("n_term")) >= F.pow(F.col("n"), F.lit(DISCLOSURE - 1)) * 0.999)
    terms = stored(words.join(terms.select("term", "t", "n_term", "as_rare", "n", "all_words"), "term"), "personal-terms")

    part = F.col("words") / F.greatest("all_words", "words")

    def telling_with(both: Column) -> Column:
        return (_tells(both, F.col("n_term"), F.col("n_entity"), F.col("n"))
                & (_by_chance(both, F.col("n_term"), F.col("as_rare"), part) <= CHANCE))

    pair = ["e", "n_entity", "words", "t", "n_term", "as_rare"]
    sets = terms.select("id", "t", "n_term", "as_rare", "n", "all_words").distinct()
    pairs = stored(entities.join(sets, "id").filter(telling_with(F.least("n_term", "n_entity"))), "personal-pairs")
    telling = pairs.groupBy(*pair, "n", "all_words").agg(F.count("*").alias("n_both")).filter(telling_with(F.col("n_both"))).select(*pair)
    marked = pairs.join(telling, pair, "left_semi").select("id", "t", "n_term").distinct().join(terms, ["id", "t", "n_term"]).select("id", "term")
    span = F.struct("start", F.lit(len(PATTERNS)).alias("rank"), "end", F.lit("term").alias("kind"), F.col("term").alias("value"))
    spans = places.join(marked, ["id", "term"]).groupBy("id", "crc").agg(F.sort_array(F.collect_list(span)).alias("terms"))
    return stored(spans, "personal-spans")


def with_terms(located: DataFrame, terms: DataFrame) -> DataFrame:
    """``located`` with all spans of a text in ``spans`` and its telling terms in ``terms``. Only rows with identifiers are joined."""
    t = terms.withColumnsRenamed({"id": "t_id", "crc": "t_crc"})
    none = F.array().cast(terms.schema["terms"].dataType)
    some = located.filter(F.size("spans") > 0).join(t, (F.col("id") == F.col("t_id")) & (F.col("crc") == F.col("t_crc")), "left").drop("t_id", "t_crc")
    return (some.withColumn("terms", F.coalesce("terms", none))
                .unionByName(located.filter(F.size("spans") == 0).withColumn("terms", none)))


def replacements(spans: Column) -> Column:
    """What to put in place of sorted spans: array of (start, end, new) that don't overlap.

    Identifiers are generalised to their kind, such as ``[email]``; telling terms become ``[term]``.
    """
    def add(done: Column, s: Column) -> Column:
        last = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0))
        new = F.struct(F.greatest(s["start"], last).alias("start"), s["end"].alias("end"), F.concat(F.lit("["), s["kind"], F.lit("]")).alias("new"))
        return F.when(s["end"] > last, F.concat(done, F.array(new))).otherwise(done)

    none = F.array().cast("array<struct<start:int,end:int,new:string>>")
    return F.when(F.size(spans) > 0, F.aggregate(spans, none, add)).otherwise(none)


def replaced(text: Column, edits: Column) -> Column:
    """The text with ``replacements`` made."""
    def piece(e: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(edits, i - 1)["end"])
        return F.concat(F.substring(text, start + 1, e["start"] - start), e["new"])

    rest = F.substring(text, F.try_element_at(edits, F.lit(-1))["end"] + 1, F.length(text))
    return F.when(F.size(edits) > 0, F.concat(F.array_join(F.transform(edits, piece), ""), rest)).otherwise(text)


def sanitised(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with identifiers and telling terms replaced in the text; other columns and all rows stay.

    Null and empty texts stay as they are. An empty table gives an empty one.
    """
    whole = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc")
    located = located_identifiers(docs, text_col, (whole,))
    spans = F.sort_array(F.concat("spans", "terms"))
    text = F.when(F.size("spans") > 0, let(replacements(spans), lambda e: replaced(F.col("_text"), e))).otherwise(F.col(f"_doc.`{text_col}`"))
    return with_terms(located, disclosing(docs, located, text_col)).select(
        *(text.alias(c) if c == text_col else F.col(f"_doc.`{c}`") for c in docs.columns))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
