"""Shared DuckDB SQL fragments that query views named after the source tables.

The SQL favours readability over performance: it uses one row per call and doesn't limit group size.
"""

from __future__ import annotations

WHITE_SPACE = "(' ' || chr(9) || chr(13) || chr(10))"


def upper(text: str) -> str:
    return (
        f"translate({text}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def word(line: str, position: int = 1) -> str:
    return rf"regexp_extract_all({line}, '[^ \t\r\n]+')[{position}]"


def sanitize_token(text: str, default: str = ".") -> str:
    return (
        f"coalesce(nullif(translate({text}, {WHITE_SPACE}, '____'), ''), '{default}')"
    )


def chromosome_number(name: str) -> str:
    stripped = f"regexp_replace({upper(f'trim({name}, {WHITE_SPACE})')}, '^CHR', '')"
    return f"""(case
        when regexp_full_match({stripped}, '[01]?[0-9]|2[0-6]') then try_cast({stripped} as int)
        else coalesce(22 + list_position(['X', 'Y', 'XY', 'MT'], {stripped}), 0) end)::int"""


def tally(condition: str) -> str:
    return f"count(*) filter (where {condition})"


def with_hwe_p_value(counts: str) -> str:
    """Build a subquery adding the HWE exact test ``p_value`` to a relation with ``n0, n1, n2``."""
    return f"""(
        with margins as (
            select distinct n0, n1, n2, n0 + n1 + n2 as n, n1 + 2 * least(n0, n2) as r
            from {counts}),
        outcomes as (
            select *, k * ln(2) - lgamma(k + 1) - lgamma((r - k) / 2 + 1)
                - lgamma(n - (r + k) / 2 + 1) as log_weight
            from (select *, unnest(range(r % 2, r + 1, 2)) as k from margins)),
        weights as (
            select *, exp(log_weight - max(log_weight) over split) as weight,
                exp(max(if(k = n1, log_weight, null)) over split
                    - max(log_weight) over split) as seen
            from outcomes window split as (partition by n0, n1, n2)),
        tails as (
            select n0, n1, n2, sum(if(weight <= seen * (1 + 1e-9), weight, 0)) / sum(weight) as tail
            from weights group by all)
        select * exclude (tail), if(tail > 1 - 1e-9, 1, greatest(tail, 1e-300)) as p_value
        from {counts} join tails using (n0, n1, n2))"""


def variant_statistics(condition: str = "true") -> str:
    """Build a subquery of per-variant statistics over the samples matching ``condition``."""
    diploid = (
        f"({condition}) and founder and chr not in (24, 26) and (chr != 23 or sex = 2)"
    )
    return f"""(
        with counted as (
            select variant_key, {tally(f"({condition}) and call is null")} as n_miss,
                {tally(condition)} as n_geno,
                2 * {tally(f"({condition}) and founder and call is not null")} as nchrobs,
                sum(call) filter (where ({condition}) and founder) as copies,
                {", ".join(f"{tally(f'{diploid} and call = {g}')} as n{g}" for g in range(3))}
            from cells group by variant_key)
        select *, n_miss / nullif(n_geno, 0) as f_miss, copies / nchrobs as a1_freq,
            least(copies, nchrobs - copies) / nchrobs as maf
        from {with_hwe_p_value("counted")})"""


def concat_calls(call: str = "call") -> str:
    return f"string_agg(coalesce(({call})::varchar, '.'), '' order by slot)"


QC_VERDICT = """case when f_miss > 0.05 then 'geno' when maf is null or maf < 0.0001 then 'maf'
    when p_value < 0.00001 then 'hwe' else 'kept' end"""

SAMPLES = f"""
samples as (
    select *, row_number() over (order by sample_key) as slot,
        father = '0' and mother = '0' as founder,
        exists (from sample_lists where list_name = 'remove'
            and {word("line", 1)} = fid and {word("line", 2)} = iid) as listed
    from study_samples)"""

VARIANTS = f"variants as (select *, {chromosome_number('chrom')} as chr from genotypes)"

STUDY = f"""{SAMPLES}, {VARIANTS},
cells as (
    select variant_key, chr, sample_key, slot, founder, sex, listed,
        if(call between 0 and 2, call::int, null) as call
    from (select variant_key, chr, unnest(calls) as call,
            unnest(range(1, (select count(*) from samples) + 1)) as slot
        from variants)
    join samples using (slot)),
statistics as (from variants join {variant_statistics()} using (variant_key)),
sample_misses as (
    select sample_key, {tally("call is null")} as n_miss, count(*) as n_geno,
        n_miss / n_geno as f_miss
    from cells group by sample_key)"""

SITES = f"sites as (select *, {chromosome_number('chrom')} as chr from panel_sites)"

PANEL = f"""{SITES},
panel_people as (select *, row_number() over (order by panel_key) as slot from panel_samples),
panel_cells as (
    select panel_site_key, pop,
        coalesce(haps[2 * slot - 1] = 1, false)::int
            + coalesce(haps[2 * slot] = 1, false)::int as call
    from sites, panel_people),
panel_totals as (
    select panel_site_key, count(*) as people, sum(call) as panel_copies
    from panel_cells group by all)"""

IMPUTED = f"""
records as (
    select *, {chromosome_number("chrom")} as chr from gen_records
    qualify row_number() over (partition by site_key order by written_at desc) = 1),
triples as (
    select site_key, slot, if(valid, a, 0) as p0, if(valid, b, 0) as p1, if(valid, c, 0) as p2,
        p0 + p1 + p2 > 0 as filled
    from (select site_key, slot,
            probs[3 * slot - 2] as a, probs[3 * slot - 1] as b, probs[3 * slot] as c,
            a between 0 and 1 and b between 0 and 1 and c between 0 and 1 as valid
        from records, samples))"""

MAF_BIN_EDGES = """
bins as (
    select bin_no::int as bin_no, edge::double as high,
        coalesce(lag(edge) over (order by bin_no), '-1')::double as low,
        coalesce('(' || lag(edge) over (order by bin_no) || ', ' || edge || ']', '0') as label
    from unnest(['0.0', '0.005', '0.01', '0.02', '0.03', '0.04', '0.05', '0.1', '0.15', '0.2',
        '0.25', '0.3', '0.4', '0.5']) with ordinality as edges (edge, bin_no))"""

SCANS = """
scans as (
    select distinct on (person_id, scanned_at) *,
        4000 - len(list_filter(calls[:4000], lambda call: call between 0 and 2)) as n_miss
    from cohort_scans),
people as (
    from scans qualify row_number() over (partition by person_id order by scanned_at desc) = 1)"""
