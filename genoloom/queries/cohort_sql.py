"""SQL reference implementations of ``queries.cohort``."""

from genoloom.queries.common_sql import SCANS, QC_VERDICT, tally, with_hwe_p_value

COHORT_SAMPLE_QC = f"""with {SCANS},
rates as (
    select person_id, n_miss / 4000 as f_miss,
        len(list_filter(calls[:4000], lambda call: call = 1)) / nullif(4000 - n_miss, 0) as het_rate
    from people),
usual as (
    select avg(het_rate) as centre, stddev_samp(het_rate) as spread from rates where f_miss <= 0.03)
select rates.*, case when f_miss > 0.03 then 'mind'
    when abs(het_rate - centre) > 3 * spread then 'het' else 'kept' end as verdict
from rates, usual"""

COHORT_MARKER_QC = f"""with {SCANS},
cells as (
    select person_id, unnest(calls[:4000]) as call, unnest(range(1, 4001)) as marker
    from people where n_miss / 4000 <= 0.03),
counted as (
    select marker::int as marker_no, {tally("call = 0")} as n0, {tally("call = 1")} as n1,
        {tally("call = 2")} as n2, count(person_id) - n0 - n1 - n2 as n_miss,
        n_miss / nullif(count(person_id), 0) as f_miss,
        (n1 + 2 * least(n0, n2)) / nullif(2 * (n0 + n1 + n2), 0) as maf
    from range(1, 4001) as markers (marker) left join cells using (marker) group by marker)
select marker_no, n0, n1, n2, n_miss, maf, p_value, {QC_VERDICT} as verdict
from {with_hwe_p_value("counted")}"""
