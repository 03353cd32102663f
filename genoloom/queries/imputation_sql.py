"""SQL equivalents of the queries in ``queries.imputation``."""

from genoloom.queries.common_sql import (
    IMPUTED,
    MAF_BIN_EDGES,
    PANEL,
    SAMPLES,
    SITES,
    STUDY,
    VARIANTS,
    chromosome_number,
    concat_calls,
    tally,
    upper,
)

_ALIGNED = f"""
strands as (
    select variant_key, chr, pos, [{upper("a1")}, {upper("a2")}] as given,
        if(list_has_all(['A', 'C', 'G', 'T'], given),
            [translate(allele, 'ACGT', 'TGCA') for allele in given], null) as flipped
    from variants where chr between 1 and 22),
aligned as (
    select variant_key, panel_site_key, coalesce(given = list_reverse(flipped), false) as ambiguous,
        case when panel_site_key is null then 6
            when given = alleles then 1 when given = list_reverse(alleles) then 2
            when flipped = alleles then 3 when flipped = list_reverse(alleles) then 4
            else 5 end as fit
    from strands left join (
        select panel_site_key, chr, pos, [{upper("a1")}, {upper("a0")}] as alleles from sites)
        using (chr, pos)
    qualify row_number() over (partition by variant_key order by fit, panel_site_key) = 1),
typed as (
    select panel_site_key, variant_key, fit = 2 as swapped from aligned where fit <= 2
    qualify variant_key = min(variant_key) over (partition by panel_site_key))"""

PANEL_ALIGNMENT = f"""with {VARIANTS}, {SITES}, {_ALIGNED}
select variant_key,
    ['match', 'swap', 'flip', 'flip_swap', 'mismatch', 'not_in_panel'][fit] as status,
    panel_site_key, ambiguous, fit > 2 as excluded
from aligned"""

TYPED_SITES = f"""with {STUDY}, {PANEL}, {_ALIGNED}
select panel_site_key, variant_key, {concat_calls("if(swapped, 2 - call, call)")} as calls,
    avg(if(swapped, 2 - call, call)) / 2 as study_freq, panel_copies / (2 * people) as panel_freq
from typed join cells using (variant_key) join panel_totals using (panel_site_key) group by all"""

_IN_WINDOW = "chr = windows.chr and pos between window_start and window_end"

WINDOW_COVERAGE = f"""with {VARIANTS}, {SITES}, {_ALIGNED},
sizes as (
    select {chromosome_number("chrom")} as chr, max(size_bp) as size_bp from chrom_sizes group by all),
windows as (
    select chr, window_start, least(window_start + 4999999, size_bp) as window_end
    from (select *, unnest(range(1, size_bp + 1, 5000000)) as window_start from sizes)
    where chr between 1 and 22)
select *, n_panel_sites - n_typed as n_untyped, n_typed = 0 as skipped from (
    select *, 'chr' || concat_ws('-', chr, window_start, window_end) as label,
        (select count(*) from variants where {_IN_WINDOW}) as n_variants,
        (select count(*) from sites where {_IN_WINDOW}) as n_panel_sites,
        (select count(*) from sites join typed using (panel_site_key) where {_IN_WINDOW}) as n_typed
    from windows)"""

MAP_POSITIONS = f"""with {VARIANTS},
points as (
    select {chromosome_number("chrom")} as chr, pos, min(cm) as cm
    from genetic_map where isfinite(cm) group by all)
select variant_key, v.chr, v.pos,
    coalesce(if(below.pos = v.pos, below.cm,
            below.cm + (above.cm - below.cm) * (v.pos - below.pos) / (above.pos - below.pos)),
        below.cm, above.cm, v.pos / 1e6) as cm,
    case when below.pos = v.pos then 'point' when below.pos < above.pos then 'between'
        when coalesce(below.pos, above.pos) is null then 'no_map' else 'edge' end as basis
from variants v
    asof left join points below on v.chr = below.chr and v.pos >= below.pos
    asof left join points above on v.chr = above.chr and v.pos < above.pos
where v.chr between 1 and 22"""

_SUMMARIES = f"""
totals as (
    select site_key, count(*) as n, {tally("filled")} as n_filled,
        sum(p0) as sum_p0, sum(p1) as sum_p1, sum(p2) as sum_p2, sum_p0 + sum_p1 + sum_p2 as mass,
        (sum_p1 + 2 * sum_p2) / nullif(2 * mass, 0) as f,
        avg(greatest(p0, p1, p2)) filter (where filled) as avg_max,
        avg(p1 + 2 * p2) filter (where filled) / 2 as t,
        avg(p1 + 4 * p2 - pow(p1 + 2 * p2, 2)) filter (where filled) as v
    from triples group by site_key),
summaries as (
    select site_key, n_filled, sum_p0, sum_p1, sum_p2, greatest(round(n - mass, 6), 0) as null_mass,
        least(f, 1 - f) as maf, avg_max,
        if(t * (1 - t) < 1e-9, 1, 1 - v / (2 * t * (1 - t))) as info
    from totals)"""

PROBABILITY_SUMMARY = f"with {SAMPLES}, {IMPUTED}, {_SUMMARIES} from summaries"

HARD_CALLS = f"""with {STUDY}, {IMPUTED},
guesses as (
    select site_key, slot,
        greatest(p0, p1, p2) as best,
        if(best >= 0.9, list_position([p0, p1, p2], best) - 1, null) as guess
    from triples),
paired as (
    select site_key, variant_key, {upper("a1")} != {upper("allele_b")} as swapped
    from records join variants using (chr, pos)
    where chr > 0 and list_sort([{upper("a1")}, {upper("a2")}])
        = list_sort([{upper("allele_a")}, {upper("allele_b")}])
    qualify variant_key = min(variant_key) over (partition by site_key))
select site_key, {concat_calls("guess")} as calls, count(guess) as n_called, variant_key,
    if(variant_key is null, null, count(guess + call)) as n_compared,
    if(variant_key is null, null, {tally("guess != if(swapped, 2 - call, call)")}) as n_discordant
from guesses left join paired using (site_key) left join cells using (variant_key, slot)
group by site_key, variant_key"""

INFO_BY_FREQUENCY = f"""with {SAMPLES}, {IMPUTED}, {_SUMMARIES}, {MAF_BIN_EDGES},
rounded as (
    select if(snp_id = '---', 'imputed', 'typed') as source,
        round(maf, 9) as maf, round(info, 9) as info
    from summaries join records using (site_key))
select origin, bin_no, count(info) as n_sites, {tally("info >= 0.4")} as n_usable,
    {tally("info >= 0.8")} as n_good, avg(info) as mean_info, median(info) as median_info
from (select *, unnest(['imputed', 'typed']) as origin from bins)
left join rounded on source = origin and maf > low and maf <= high group by all"""
