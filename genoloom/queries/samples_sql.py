"""SQL equivalents of the queries in ``queries.samples``."""

from genoloom.queries.common_sql import PANEL, STUDY, tally, upper

SAMPLE_MISSINGNESS = f"""with {STUDY}
select sample_key, fid, iid, n_miss, n_geno, f_miss, 1 - f_miss as call_rate
from samples join sample_misses using (sample_key)"""


def _inbreeding_stats(chromosomes: str) -> str:
    return f"""(
        select sample_key, samples.sex, count(call) as n_called, {tally("call in (0, 2)")} as o_hom,
            coalesce(sum(1 - 2 * a1_freq * (1 - a1_freq)), 0) as e_hom,
            if(n_called > 0, (o_hom - e_hom) / (n_called - e_hom), null) as f
        from samples left join (
            select sample_key, call, a1_freq from cells join statistics using (variant_key, chr)
            where chr {chromosomes} and maf > 0 and call is not null) using (sample_key)
        group by sample_key, samples.sex)"""


SEX_CHECK = f"""with {STUDY}
select sample_key, if(sex in (1, 2), sex, 0) as pedsex,
    case when f > 0.8 then 1 when f < 0.2 then 2 else 0 end as snpsex,
    if(pedsex = snpsex and pedsex != 0, 'OK', 'PROBLEM') as status, n_called, f
from {_inbreeding_stats("= 23")}"""

HETEROZYGOSITY_OUTLIERS = f"""with {STUDY},
rates as (
    select * exclude (sex), (n_called - o_hom) / nullif(n_called, 0) as het_rate
    from {_inbreeding_stats("between 1 and 22")})
select *, avg(het_rate) over () - 3 * stddev_samp(het_rate) over () as limit_low,
    avg(het_rate) over () + 3 * stddev_samp(het_rate) over () as limit_high,
    coalesce(het_rate < limit_low or het_rate > limit_high, false) as outlier
from rates"""

RELATIONSHIP_MATRIX = f"""with {STUDY},
vectors as (
    select sample_key, list((call is not null)::double order by variant_key) as called,
        list(coalesce((call - 2 * a1_freq) / sqrt(2 * a1_freq * (1 - a1_freq)), 0)
            order by variant_key) as z
    from cells join statistics using (variant_key, chr)
    where chr between 1 and 22 and maf > 0 group by all)
select a.sample_key as key_a, b.sample_key as key_b,
    list_dot_product(a.called, b.called)::bigint as n_called,
    list_dot_product(a.z, b.z) / len(a.z) as relationship
from vectors a join vectors b on a.sample_key <= b.sample_key"""

PANEL_MERGE = f"""with {STUDY}, {PANEL},
named as (
    select rsid, panel_site_key, {upper("a0")} as site_a0, {upper("a1")} as site_a1
    from sites where rsid != '.'
    qualify panel_site_key = min(panel_site_key) over (partition by rsid)),
own as (
    select variant_key, count(call) as called, coalesce(sum(call), 0) as copies
    from cells group by all)
select variant_key, panel_site_key,
    case [{upper("a1")}, {upper("a2")}] when [site_a1, site_a0] then 'match'
        when [site_a0, site_a1] then 'swap' else 'conflict' end as status,
    if(status = 'conflict', null, called + people) as n_called,
    (copies + case status when 'match' then panel_copies
        when 'swap' then 2 * people - panel_copies end)::bigint as a1_copies
from variants join named using (rsid) join own using (variant_key)
    join panel_totals using (panel_site_key)"""
