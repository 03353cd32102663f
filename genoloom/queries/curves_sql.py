"""SQL reference implementations of ``queries.curves``."""

from genoloom.queries.common_sql import MAF_BIN_EDGES, STUDY

MAF_BINS = f"""with {STUDY}, {MAF_BIN_EDGES}
select bin_no, label, count(maf) as n_variants
from bins left join statistics on maf > low and maf <= high group by all"""

MAF_SPECTRUM = f"""with {STUDY}
select row_number() over (order by maf) as step_no, maf, count(*) as n_variants,
    sum(count(*)) over (order by maf) / (select count(*) from variants) as cum_share
from statistics where maf is not null group by maf"""

MISSINGNESS_SPECTRUM = f"""with {STUDY},
items as (
    select 'variant' as kind, n_miss, f_miss from statistics
    union all select 'sample', n_miss, f_miss from sample_misses)
select kind, n_miss, count(*) as n_items, -log10(nullif(f_miss, 0)) as neg_log10,
    sum(count(*)) over (partition by kind order by n_miss desc)
        / sum(count(*)) over (partition by kind) as cum_share
from items group by kind, n_miss, f_miss qualify n_miss > 0"""

HWE_QQ = f"""with {STUDY}
select row_number() over (order by p_value) as rank_no, p_value,
    rank_no / count(*) over () as cum_share,
    -log10(p_value) as observed, -log10(cum_share) as expected
from statistics"""
