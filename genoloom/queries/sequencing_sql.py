"""SQL equivalents of the queries in ``queries.sequencing``."""

from genoloom.queries.common_sql import STUDY, chromosome_number, tally, upper, word

_REQUIRED_COLUMNS = "['POS', 'ID', 'REF', 'ALT', 'FILTER', 'FORMAT']"


def _field(column_name: str) -> str:
    return f"field[len(columns) + 1 - list_position(list_reverse(columns), '{column_name}')]"


def genotype_to_probabilities(genotype: str) -> str:
    return f"""case when {genotype} in ('0/0', '0|0') then '1 0 0'
        when {genotype} in ('0/1', '1/0', '0|1', '1|0') then '0 1 0'
        when {genotype} in ('1/1', '1|1') then '0 0 1'
        when {genotype} in
            ('.', './.', '.|.', '0/.', '1/.', '0/2', '1/2', '2/2', '0/3', '1/3', '2/3', '3/3')
        then '0.33 0.33 0.33' end"""


def _gen_line(probabilities: str) -> str:
    site_fields = (
        "[field[1], id, pos, if(ref = '<DEL>', '-', ref), if(alt = '<DEL>', '-', alt)]"
    )
    return f"array_to_string({site_fields} || {probabilities}, ' ')"


def _is_base(allele: str) -> str:
    return f"regexp_full_match({allele}, '[ACGTacgt]')"


VCF = f"""
lines as (select file_id, line_no, string_split(line, chr(9)) as field from vcf_lines),
headers as (
    select file_id, line_no as header_line, len(field) as n_fields,
        field[:coalesce(list_position(field, 'FORMAT'), len(field))] as columns,
        field[len(columns) + 1:] as names
    from lines where field[1] = '#CHROM'
    qualify line_no = min(line_no) over (partition by file_id)),
files as (
    select *, coalesce('missing_'
        || list_filter({_REQUIRED_COLUMNS}, lambda name: not list_contains(columns, name))[1], 'ok') as status
    from headers),
parsed as (
    select file_id, line_no, field, names, n_fields, {_field("POS")} as pos, {_field("ID")} as id,
        {_field("REF")} as ref, {_field("ALT")} as alt, {_field("FILTER")} as passed,
        {_field("FORMAT")} as format, field[len(columns) + 1:] as entries,
        [split_part(entry, ':', 1) for entry in field[len(columns) + 1:]] as codes
    from lines join files using (file_id) where status = 'ok' and line_no > header_line),
vcf_records as (
    select *, case
        when len(field) != n_fields or not regexp_full_match(pos, '[0-9]{{1,18}}') then 'malformed'
        when try_cast(pos as bigint) > 1000000000 then 'range'
        when passed not in ('PASS', '.') then 'filter'
        when contains(alt, ',') then 'multiallelic'
        when list_count(coded) < len(coded) then 'genotype' else 'ok' end as reason
    from (select *, [{genotype_to_probabilities("code")} for code in codes] as coded from parsed))"""

VCF_HEADER_CHECK = f"""with {VCF}
select file_id, coalesce(status, 'no_header') as status, header_line,
    if(files.status = 'ok', len(names), null) as n_samples,
    if(files.status = 'ok', {tally("line_no > header_line")}, null) as n_records
from lines left join files using (file_id) group by file_id, files.status, header_line, names"""

VCF_REJECT_COUNTS = (
    f"with {VCF} select file_id, reason, count(*) as n from vcf_records group by all"
)

VCF_TO_GEN = f"""with {VCF}
select file_id, line_no, {_gen_line("coded")} as gen_line from vcf_records where reason = 'ok'"""

VCF_LIKELIHOODS_TO_GEN = rf"""with {VCF},
sound as (
    select *, list_position(string_split(format, ':'), 'GL') as gl
    from vcf_records where reason in ('ok', 'genotype')),
logs as (
    select *, [if(regexp_full_match(piece || ',', '(-?[0-9]+(\.[0-9]+)?,){{3}}'),
            try_cast(string_split(piece, ',') as double[]), null)
        for piece in [string_split(entry, ':')[gl] for entry in entries]] as log_triples
    from sound),
powers as (
    select *, [if(list_max(three) <= 300, [pow(10, x) for x in three], null)
        for three in log_triples] as power_triples
    from logs),
converted as (
    select *, if(gl is null, coded, [
        array_to_string([printf('%.4f', if(x = 0, 0, x / list_sum(three))) for x in three], ' ')
        for three in power_triples]) as triples
    from powers)
select file_id, line_no, gl is not null as from_gl, {_gen_line("triples")} as gen_line
from converted where list_count(triples) = len(triples)"""

VCF_SUBSET_TO_GEN = f"""with {VCF},
wanted as (
    select list(name) as chosen from (
        select {word("line")} as name from sample_lists where list_name = 'include'
        except select {word("line")} from sample_lists where list_name = 'exclude')),
converted as (
    select *, [if(code in ('.', './.'), '1 0 0', {genotype_to_probabilities("code")})
        for code, place in codes if list_contains(chosen, names[place])] as triples
    from vcf_records, wanted
    where reason in ('ok', 'genotype') and {_is_base("ref")} and {_is_base("alt")})
select file_id, line_no, len(triples) as n_samples, {_gen_line("triples")} as gen_line
from converted where list_count(triples) = len(triples)"""

VCF_VARIANT_CLASSES = f"""with {VCF},
judged as (
    select file_id, mode, alt, case mode
        when 'snps' then {_is_base("ref")} and {_is_base("alt")}
        when 'indels' then {_is_base("ref")} and length(alt) > 1
            or length(ref) > 1 and {_is_base("alt")}
        else '-' in (ref, alt) or length(ref) > 1 and length(alt) > 1 end as wanted
    from (select file_id, unnest(['snps', 'indels', 'svs']) as mode from files where status = 'ok')
    left join (from vcf_records where reason in ('ok', 'genotype')) using (file_id))
select file_id, mode, {tally("alt = '.'")} as n_monomorphic,
    {tally("alt != '.' and not wanted")} as n_other, {tally("alt != '.' and wanted")} as n_kept
from judged group by all"""

VCF_ARRAY_CONCORDANCE = f"""with {STUDY}, {VCF},
paired as (
    select variant_key, names, codes, {upper("a1")} != {upper("alt")} as swapped
    from vcf_records join variants
        on chr = {chromosome_number("field[1]")} and variants.pos = try_cast(vcf_records.pos as bigint)
    where reason = 'ok' and chr > 0
        and list_sort([{upper("a1")}, {upper("a2")}]) = list_sort([{upper("ref")}, {upper("alt")}])
    qualify variant_key = min(variant_key) over (partition by file_id, line_no)),
compared as (
    select sample_key,
        (code[1] = '1')::int + (code[3] = '1')::int != if(swapped, 2 - call, call) as differs
    from (select variant_key, swapped, unnest(names) as iid, unnest(codes) as code from paired)
    join (from samples qualify count(*) over (partition by iid) = 1) using (iid)
    join cells using (variant_key, sample_key)
    where regexp_full_match(code, '[01][/|][01]'))
select sample_key, count(differs) as n_compared, {tally("differs")} as n_discordant,
    n_discordant / nullif(n_compared, 0) as discordance
from samples left join compared using (sample_key) group by sample_key"""


_SITES = f"""sites as (
    select file_id, names, codes, {chromosome_number("field[1]")} as chr, pos::bigint as pos,
        {upper("ref")} as ref, {upper("alt")} as alt
    from vcf_records where reason = 'ok')"""

EXACT_DISTINCT_SITES = f"""with {VCF}, {_SITES}
select coalesce(chr, -1) as chr, count(*) as n_records,
    count(distinct (sites.chr, pos, ref, alt)) as n_sites
from sites group by rollup (sites.chr)"""

VCF_MERGE_RUN = f"""with {VCF}, {_SITES},
everyone as (select distinct unnest(names) as name from files where status = 'ok'),
readings as (
    select chr, pos, ref, alt, name, list(distinct code[1]::int + code[3]::int) as seen
    from (select *, unnest(names) as name, unnest(codes) as code from sites)
    where regexp_full_match(code, '[01][/|][01]') group by all),
cells as (
    select * from everyone,
        (select chr, pos, ref, alt, count(distinct file_id) as n_files from sites group by all))
select chr, pos, ref, alt, n_files, {tally("len(seen) > 1")} as n_conflicts,
    string_agg(if(len(seen) = 1, seen[1]::text, '.'), '' order by encode(name)) as calls
from cells left join readings using (chr, pos, ref, alt, name) where chr > 0 group by all"""
