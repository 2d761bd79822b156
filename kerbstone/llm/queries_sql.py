"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_DUPLICATES = f"""
select doc_id,
       max(doc_id) over copies as keep_id,
       count(*) over copies as group_size,
       row_number() over (copies order by doc_id desc nulls last) = 1 as kept,
       sha256(lowered) as text_sha256
from (select doc_id, {_LOWERCASE_TEXT} as lowered from documents)
window copies as (partition by lowered)
"""

DEDUPLICATED_LINES = rf"""
with numbered as (select row_number() over () as document, * from documents),
lines as (
    select document, doc_id,
           unnest(string_split(coalesce(text, ''), chr(10))) as line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) as number,
           regexp_replace(unnest(string_split({_LOWERCASE_TEXT}, chr(10))), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') as key
    from numbered
),
judged as (select *, length(key) >= 10 and doc_id > min(doc_id) over (partition by key) as dropped from lines)
select doc_id,
       count(*) as n_lines,
       count(*) filter (dropped) as n_dropped,
       sha256(coalesce(string_agg(line, chr(10) order by number) filter (not dropped), '')) as kept_sha256
from judged
group by document, doc_id
"""

ARCHIVE_RECORDS = """
with payloads as (
    select page_id, strlen(coalesce(html, '')) as payload_bytes, sha256(coalesce(html, '')) as payload_digest from pages
),
originals as (
    select *, if(payload_bytes >= 100, nullif(min(page_id) over copies, page_id), null) as refers_to
    from payloads
    window copies as (partition by payload_digest)
)
select page_id, payload_bytes, payload_digest, if(refers_to is null, 'response', 'revisit') as record_type, refers_to
from originals
"""
