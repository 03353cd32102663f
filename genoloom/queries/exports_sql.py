"""SQL equivalents of the queries in ``queries.exports``."""

from genoloom.queries.common_sql import (
    IMPUTED,
    SAMPLES,
    STUDY,
    chromosome_number,
    concat_calls,
    sanitize_token,
    word,
)

BED_EXPORT = f"""with {STUDY},
bytes as (
    select variant_key, (slot - 1) // 4 as byte_no,
        sum((case call when 2 then 0 when 1 then 2 when 0 then 3 else 1 end)
            << (2 * ((slot - 1) % 4))) as bits
    from cells group by all)
select variant_key, row_number() over (order by variant_key) as line_no,
    string_agg(printf('%02X', bits::int), '' order by byte_no) as bed_hex
from bytes group by variant_key"""

CHROMOSOME_SPLIT = f"""with {STUDY},
turned as (
    select variant_key, chr, pos, if(a1_freq > 0.5, a2, a1) as a1, if(a1_freq > 0.5, a1, a2) as a2,
        coalesce(a1_freq > 0.5, false) as swapped
    from statistics where chr between 1 and 22)
select turned.*, {concat_calls("if(swapped, 2 - call, call)")} as calls
from turned join cells using (variant_key) group by all"""


def _is_listed(list_name: str) -> str:
    return f"exists (from variant_lists where list_name = '{list_name}' and {word('line')} = rsid)"


LIST_SUBSET = f"""with {STUDY}
select variant_key, rsid, count(*) as n_samples, count(call) as n_called,
    coalesce(sum(call), 0)::bigint as a1_copies
from (select variant_key, rsid from variants
    where {_is_listed("extract")} and not {_is_listed("exclude")})
join cells using (variant_key) where not listed group by all"""

RANGE_EXTRACT = f"""with {STUDY},
ranges as (
    select distinct {chromosome_number("part.name")} as chr, try_cast(part.low as bigint) as range_start,
        try_cast(part.high as bigint) as range_end
    from (select regexp_extract({word("line")}, '^([^:]*):([0-9]{{1,18}})-([0-9]{{1,18}})$',
            ['name', 'low', 'high']) as part
        from variant_lists where list_name = 'ranges'))
select ranges.*, count(pos) as n_variants, coalesce(sum(n_miss), 0)::bigint as n_miss,
    min(pos) as first_pos, max(pos) as last_pos
from ranges
left join statistics on statistics.chr = ranges.chr and pos between range_start and range_end
where ranges.chr > 0 and range_start <= range_end group by all"""

GEN_TEXT_INGEST = f"""with {SAMPLES}, {IMPUTED},
sums as (
    select site_key, count(*) as n_samples, sum(p0) as sum_p0, sum(p1) as sum_p1, sum(p2) as sum_p2
    from triples group by all)
select chr, row_number() over (partition by chr order by pos, site_key) as line_no,
    {sanitize_token("rsid")} as rsid, pos, {sanitize_token("allele_a")} as allele_a, {sanitize_token("allele_b")} as allele_b,
    n_samples, sum_p0, sum_p1, sum_p2
from records join sums using (site_key)"""

# Covers the genotypes and probabilities from ``sharded_release``. Its p-values cannot be
# computed in SQL.
RELEASED_RECORDS = f"""with {SAMPLES}, {IMPUTED}
select 'bed' as kind, {chromosome_number("chrom")} as chr,
    row_number() over (partition by chr order by pos, variant_key) as record_no,
    pos, {sanitize_token("rsid")} as rsid, bed_hex, null::double as dosage_sum
from genotypes join ({BED_EXPORT}) using (variant_key)
union all
select 'bgen', chr, row_number() over (partition by chr order by pos, site_key),
    pos, coalesce(nullif(rsid, ''), '.'), null,
    (select sum(round(32768 * p1) + 2 * round(32768 * p2)) / 32768
        from triples where triples.site_key = records.site_key)
from records"""
