"""SQL equivalents of the queries in ``queries.variants``."""

from genoloom.queries.common_sql import (
    STUDY,
    VARIANTS,
    QC_VERDICT,
    tally,
    variant_statistics,
)

VARIANT_MISSINGNESS = f"with {STUDY} select variant_key, chr, rsid, n_miss, n_geno, f_miss from statistics"

ALLELE_FREQUENCY = f"""with {STUDY}
select variant_key, if(a1_freq > 0.5, a2, a1) as minor_allele,
    if(a1_freq > 0.5, a1, a2) as major_allele, nchrobs, a1_freq, maf
from statistics"""

HWE_EXACT = f"""with {STUDY}
select variant_key, n0, n1, n2, n1 / n as o_het, 2 * p * (1 - p) as e_het, p_value
from (select *, nullif(n0 + n1 + n2, 0) as n, (n1 + 2 * n2) / (2 * n) as p from statistics)"""

HWE_REPORT_BY_STATUS = f"""with {STUDY},
status as (
    select sample_key, affected from samples join phenotypes on (fid, iid) = (id_1, id_2)
    qualify line_no = max(line_no) over (partition by sample_key))
select variant_key, test, concat_ws('/', n2, n1, n0) as geno, p_value from (
    select 'ALL' as test, * from {variant_statistics()}
    union all select 'AFF', *
    from {variant_statistics("sample_key in (select sample_key from status where affected = 1)")}
    union all select 'UNAFF', *
    from {variant_statistics("sample_key in (select sample_key from status where affected = 0)")}
    )"""

_DUPLICATES_QUERY = """
select variant_key, chr, pos, rsid, f_miss,
    first(variant_key) over (partition by chr, pos order by n_miss, variant_key) as kept_key
from statistics qualify kept_key != variant_key"""

DUPLICATE_POSITIONS = f"with {STUDY} {_DUPLICATES_QUERY}"

DUPLICATE_REMOVAL = f"""with {STUDY}
select variant_key, chr, pos, rsid, n_miss from statistics anti join ({_DUPLICATES_QUERY}) using (rsid)"""

VARIANT_ORDER_CHECK = f"""with {VARIANTS},
lines as (
    select variant_key, [chr, pos] as place, lag([chr, pos]) over file as place_before,
        lag(variant_key) over file as key_before,
        min(variant_key) over (partition by rsid) as namesake
    from variants window file as (order by variant_key))
select variant_key, 'repeated_name' as problem, namesake as other_key
from lines where namesake != variant_key
union all select variant_key, 'repeated_position', key_before from lines where place_before = place
union all select variant_key, 'unsorted', key_before from lines where place_before > place"""


def _stats_after_sample_filter(cutoff: str) -> str:
    return variant_statistics(
        f"sample_key in (select sample_key from sample_misses where f_miss <= {cutoff})"
    )


SEQUENTIAL_FILTERS = f"""with {STUDY}
select 'variant' as kind, variant_key as item_key, {QC_VERDICT} as verdict,
    case verdict when 'geno' then f_miss when 'maf' then maf when 'hwe' then p_value
        end as failed_value
from {_stats_after_sample_filter("0.03")}
union all
select 'sample', sample_key, if(f_miss > 0.03, 'mind', 'kept'), if(f_miss > 0.03, f_miss, null)
from sample_misses"""

_PER_SAMPLE_CUTOFF = " union all ".join(
    f"select '{cutoff}' as cut_mind, * from {_stats_after_sample_filter(cutoff)}"
    for cutoff in ("0.01", "0.03", "0.1")
)

CUTOFF_SWEEP = f"""with {STUDY},
judged as (
    select cut_mind, cut_geno, cut_maf, cut_hwe, n_geno as n_samples, case
        when f_miss > cut_geno::double then 'geno'
        when cut_maf != 'off' and (maf is null or maf < try_cast(cut_maf as double)) then 'maf'
        when p_value < cut_hwe::double then 'hwe' else 'kept' end as verdict
    from ({_PER_SAMPLE_CUTOFF}),
        unnest(['0.02', '0.05', '0.1']) as g (cut_geno),
        unnest(['off', '0.0001', '0.01', '0.05']) as m (cut_maf),
        unnest(['0.001', '0.00001', '0.0000001']) as h (cut_hwe))
select cut_mind, cut_geno, cut_maf, cut_hwe, (select count(*) from samples) - n_samples as n_mind,
    {tally("verdict = 'geno'")} as n_geno, {tally("verdict = 'maf'")} as n_maf,
    {tally("verdict = 'hwe'")} as n_hwe, n_samples, {tally("verdict = 'kept'")} as n_variants
from judged group by cut_mind, cut_geno, cut_maf, cut_hwe, n_samples"""

LD_PAIRS = f"""with {STUDY},
vectors as (
    select variant_key, list((call is not null)::double order by slot) as called,
        list(coalesce(call, 0)::double order by slot) as x,
        list(coalesce(call * call, 0)::double order by slot) as xx
    from cells where founder group by all),
numbered as (
    select variant_key, chr, pos,
        row_number() over (partition by chr order by pos, variant_key) - 1 as i
    from variants where chr > 0),
neighbours as (
    select a.variant_key as key_a, b.variant_key as key_b, a.chr, b.pos - a.pos as distance
    from numbered a join numbered b on a.chr = b.chr and b.i > a.i and b.i < a.i // 20 * 20 + 100),
sums as (
    select neighbours.*, list_dot_product(a.called, b.called)::bigint as n,
        list_dot_product(a.x, b.called)::hugeint as sx,
        list_dot_product(a.called, b.x)::hugeint as sy,
        n * list_dot_product(a.x, b.x)::hugeint - sx * sy as covariance,
        (n * list_dot_product(a.xx, b.called)::hugeint - sx * sx)
            * (n * list_dot_product(a.called, b.xx)::hugeint - sy * sy) as spread
    from neighbours join vectors a on a.variant_key = key_a join vectors b on b.variant_key = key_b)
select key_a, key_b, chr, distance, n, covariance * covariance / spread as r2
from sums where 5 * covariance * covariance > spread"""
