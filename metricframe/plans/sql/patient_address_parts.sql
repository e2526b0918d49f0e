-- Address on one line and its second-last token.
with a as (select patient_id, state,
                  replace(replace(replace(address, chr(13) || chr(10), ', '), chr(13), ', '), chr(10), ', ') as address_one_line
           from patients),
t as (select *, string_split(address_one_line, ' ') as toks from a)
select patient_id, address_one_line,
       case when len(toks) >= 2 then toks[len(toks) - 1] end as state_token,
       (case when len(toks) >= 2 then toks[len(toks) - 1] end) = state as state_matches
from t
