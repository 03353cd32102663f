"""DuckDB SQL reference implementations for the parts of the query results that are exact."""

REPEATED_BYTES = r"""
with texts as (select doc_id, hex(encode(coalesce(text, ''))) as digits from documents),
windows as (
    select doc_id, start, substr(digits, 2 * start + 1, 100) as bytes
    from (select *, unnest(range(length(digits) // 2 - 49)) as start from texts)
),
repeats as (
    select doc_id, start from windows qualify doc_id > min(doc_id) over (partition by bytes)
),
steps as (
    select doc_id, start - lag(start) over (partition by doc_id order by start) as step
    from repeats
),
removed as (
    select doc_id, sum(least(step, 50)) as n_removed, count_if(coalesce(step > 50, true)) as n_spans
    from steps group by doc_id
)
select doc_id, length(digits) // 2 as n_bytes,
    coalesce(n_removed, 0)::bigint as n_removed, coalesce(n_spans, 0)::bigint as n_spans
from texts left join removed using (doc_id)
"""

ARCHIVED_PAGES = r"""
with hashed as (
    select page_id, coalesce(url, 'about:blank') as url, strlen(coalesce(html, '')) as size,
        unhex(sha1(coalesce(html, '')))::bit::varchar as bits,
        min(page_id) over (partition by coalesce(html, '')) as first_id
    from pages
)
select page_id, size as payload_bytes,
    array_to_string(list_transform(range(32), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * i + 1, 5))::int + 1]
    ), '') as payload_digest,
    if(page_id = first_id, 'response', 'revisit') as record_type,
    nullif(first_id, page_id) as refers_to, url
from hashed
"""

BASE_STATISTICS = r"""
with texts as (
    select doc_id, coalesce(text, '') as whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') as words,
        [l for l in string_split(whole, chr(10)) if regexp_matches(l, '[^\x20\x09-\x0D]')] as lines
    from documents
),
placed as (select doc_id, unnest(words) as word, unnest(range(len(words))) as place from texts),
windows as (
    select doc_id, place, word || ' ' || lead(word) over w || ' ' || lead(word, 2) over w as three
    from placed window w as (partition by doc_id order by place)
),
repeats as (
    select doc_id, place from windows where three is not null
    qualify count(*) over (partition by doc_id, three) > 1
),
covered as (
    select doc_id, count(distinct place + step) as n
    from repeats, range(3) as steps(step) group by doc_id
)
select doc_id, len(words) as n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(n, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from texts left join covered using (doc_id)
"""
