"""The results of the table jobs stated as DuckDB SQL.

Each constant is one statement over the input tables, registered as views
under their table names, and returns what the job of the same name returns.
The statements are an independent statement of the same rules: the tests run
them next to the Spark jobs and compare the rows.  Shared pieces (the
coordinate key, the trace grade, the labelled dataset) are fragments below.
"""

from __future__ import annotations

from pkgtrace.functions.keys import ECOSYSTEM_ALIASES, STRIP_CHARS

# --- the coordinate key -----------------------------------------------------

# Characters whose full case folding differs from their lower-case form,
# derived from Python's Unicode tables: one-to-one foldings and expansions.
_FOLDS = [(c, c.casefold()) for c in map(chr, range(0x110000)) if c.casefold() != c and c == c.lower()]
_ONE = [(c, f) for c, f in _FOLDS if len(f) == 1]
_MANY = [(c, f) for c, f in _FOLDS if len(f) > 1]


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def strip_sql(x: str) -> str:
    return f"trim(coalesce({x}, ''), {_lit(STRIP_CHARS)})"


def fold_sql(x: str) -> str:
    out = f"translate(lower({x}), {_lit(''.join(c for c, _ in _ONE))}, {_lit(''.join(f for _, f in _ONE))})"
    for c, f in _MANY:
        out = f"replace({out}, {_lit(c)}, {_lit(f)})"
    return out


def ecosystem_sql(x: str) -> str:
    cases = " ".join(f"WHEN {_lit(a)} THEN {_lit(t)}" for a, t in ECOSYSTEM_ALIASES.items())
    e = f"lower({strip_sql(x)})"
    return f"(CASE {e} {cases} ELSE {e} END)"


def keyed(src: str, eco: str, name: str, version: str) -> str:
    """``src`` (a table or subquery) with ``k_ecosystem, k_name, k_version``."""
    folded = fold_sql(strip_sql(name))
    return f"""(SELECT *, CASE WHEN k_ecosystem = 'pypi' THEN regexp_replace({folded}, '[-_.]+', '-', 'g')
                 ELSE {folded} END AS k_name, {strip_sql(version)} AS k_version
          FROM (SELECT *, {ecosystem_sql(eco)} AS k_ecosystem FROM {src}))"""


# --- reports ----------------------------------------------------------------

_LISTS = [(p, f) for p in ("import", "install") for f in ("Files", "Sockets", "Commands", "DNS")]


def _lists(phase_expr) -> str:
    return ", ".join(f'{phase_expr(p)}.{f} AS {p}_{f}' for p, f in _LISTS)


def _map_phase(p: str) -> str:
    return f"analysis['{p}']"


def _struct_phase(p: str) -> str:
    return f'analysis."{p}"'


_GRADE = """
    SELECT *, CASE WHEN analysis IS NULL THEN 'missing'
                   WHEN si = 'completed' AND sn = 'completed' THEN 'completed'
                   WHEN si = 'completed' OR sn = 'completed' THEN 'partial_completed'
                   WHEN si = 'error_analysis' OR sn = 'error_analysis' THEN 'error_analysis'
                   ELSE si || '+' || sn END AS Analysis_Status
    FROM (SELECT *, coalesce(nullif(analysis['import'].Status, ''), 'missing') AS si,
                 coalesce(nullif(analysis['install'].Status, ''), 'missing') AS sn,
                 CASE WHEN analysis IS NULL THEN 0 ELSE """ + " + ".join(
    f"(coalesce(len(analysis['{p}'].{f}), 0) > 0)::INT" for p, f in _LISTS) + """ END AS populated
          FROM run_reports WHERE package IS NOT NULL)"""

GRADED = f"""(SELECT *, populated > 0 AS Trace_Valid,
       (CASE WHEN Analysis_Status = 'completed' THEN 1000000000000000 ELSE 0 END
        + CASE WHEN Analysis_Status = 'partial_completed' THEN 500000000000000 ELSE 0 END
        + populated::BIGINT * 1000000000000 + mtime)::BIGINT AS score
  FROM ({_GRADE}))"""

TRACE_QUALITY = f"SELECT report_id, Analysis_Status, populated::INT AS populated, Trace_Valid, score FROM {GRADED}"

FLATTEN_REPORTS = f"""
SELECT report_id, coalesce(package.Ecosystem, '') AS Ecosystem, coalesce(package.Name, '') AS Name,
       coalesce(package.Version, '') AS Version, {_lists(_map_phase)}
FROM run_reports WHERE package IS NOT NULL"""

# --- manifest ---------------------------------------------------------------

LATEST = f"""(SELECT round, k_ecosystem, k_name, k_version, attempt_seq, timestamp_utc, timed_out, local_archive
  FROM (SELECT round, k_ecosystem, k_name, k_version, attempt_seq, coalesce(timestamp_utc, '') AS timestamp_utc,
               coalesce(lower(timed_out) = 'true', false) AS timed_out, {strip_sql('local_archive')} AS local_archive,
               row_number() OVER (PARTITION BY round, k_ecosystem, k_name, k_version
                                  ORDER BY coalesce(timestamp_utc, '') DESC, attempt_seq DESC) AS rn
        FROM {keyed("run_attempts", "ecosystem", "name", "version")}
        WHERE source = 'backstabbers' AND {strip_sql('local_archive')} <> '')
  WHERE rn = 1)"""

LATEST_LOCAL_ATTEMPTS = f"SELECT * FROM {LATEST}"

TIMEOUT_RATES = f"""
SELECT round, k_ecosystem, count(*) AS attempts, count(*) FILTER (WHERE timed_out) AS timed_out,
       (count(*) FILTER (WHERE timed_out))::DOUBLE / count(*) AS share
FROM {LATEST} GROUP BY round, k_ecosystem"""

NORMALIZE_COORDINATES = f"""
SELECT request_seq, k_ecosystem, k_name, k_version FROM {keyed("package_requests", "ecosystem", "name", "version")}"""

COORDINATES = f"""(SELECT request_seq, ecosystem, name, version FROM (
    SELECT request_seq, {ecosystem_sql('ecosystem')} AS ecosystem, {strip_sql('name')} AS name,
           {strip_sql('version')} AS version FROM package_requests)
  WHERE ecosystem <> '' AND name <> '')"""

READ_COORDINATES = f"SELECT * FROM {COORDINATES}"

RESULT_PREFIXES = f"""
SELECT request_seq, regexp_replace(regexp_replace(ecosystem || '-' || name || '-' || version, '[/\\\\]', '__', 'g'),
                                   '[\\r\\n]', '_', 'g') AS prefix
FROM {COORDINATES}"""

EPOCH_SECONDS = """
SELECT attempt_seq,
       epoch(try_strptime(replace(substr(timestamp_utc, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'))::DOUBLE
         AS epoch_seconds
FROM run_attempts"""

MANIFEST_ANOMALIES = f"""
SELECT attempt_seq, list_sort(list_filter([
         CASE WHEN {strip_sql('returncode')} <> '' AND NOT regexp_full_match(returncode, '\\s*[+-]?\\d+\\s*')
              THEN 'bad_returncode' END,
         CASE WHEN timed_out <> '' AND lower(timed_out) NOT IN ('true', 'false') THEN 'bad_timed_out' END,
         CASE WHEN timestamp_utc = '' THEN 'blank_timestamp' END,
         CASE WHEN timestamp_utc <> '' AND prev_max IS NOT NULL AND timestamp_utc < prev_max THEN 'late' END,
         CASE WHEN source = 'backstabbers' AND {strip_sql('local_archive')} = '' THEN 'local_without_archive' END,
         CASE WHEN timestamp_utc <> ''
                   AND NOT regexp_matches(timestamp_utc, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN 'odd_timestamp' END,
         CASE WHEN source = 'registry' AND {strip_sql('local_archive')} <> '' THEN 'registry_with_archive' END
       ], lambda x: x IS NOT NULL)) AS issues
FROM (SELECT *, max(nullif(timestamp_utc, '')) OVER (PARTITION BY round ORDER BY attempt_seq
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM run_attempts)
WHERE len(issues) > 0"""

# --- the labelled dataset ---------------------------------------------------

_CANDIDATES = f"""(SELECT * FROM {keyed(f"(SELECT * FROM {GRADED} WHERE file_name LIKE '%.json' AND raw_text IS NULL)",
                                         "package.Ecosystem", "package.Name", "package.Version")})"""

BEST = f"""(SELECT * FROM (
    SELECT c.*, l.timed_out, l.local_archive,
           row_number() OVER (PARTITION BY c.k_ecosystem, c.k_name, c.k_version
                              ORDER BY c.priority DESC, c.score DESC, c.file_name, c.report_id) AS rn
    FROM {_CANDIDATES} c JOIN {LATEST} l USING (round, k_ecosystem, k_name, k_version))
  WHERE rn = 1)"""

BEST_REPORT_PER_KEY = f"SELECT k_ecosystem, k_name, k_version, report_id, round, score FROM {BEST}"

_METRICS = f"""(SELECT * , {strip_sql('version')} = '' AS versionless
  FROM {keyed("attack_metrics", "pkg_type", "name", "version")})"""

SUB_LABEL_OF_BEST = f"""(SELECT b.k_ecosystem, b.k_name, b.k_version,
       coalesce((SELECT coalesce(m.attack_type, '') FROM {_METRICS} m
                 WHERE m.k_ecosystem = b.k_ecosystem AND m.k_name = b.k_name AND m.k_version = b.k_version
                 ORDER BY m.metric_seq DESC LIMIT 1),
                (SELECT coalesce(m.attack_type, '') FROM {_METRICS} m
                 WHERE m.versionless AND m.k_ecosystem = b.k_ecosystem AND m.k_name = b.k_name
                 ORDER BY m.metric_seq DESC LIMIT 1), '') AS Sub_Label
  FROM {BEST} b)"""

SUB_LABELS = f"SELECT * FROM {SUB_LABEL_OF_BEST}"

_DATASET_COLUMNS = ("Ecosystem, Version, Name, " + ", ".join(f"{p}_{f}" for p, f in _LISTS)
                    + ", Label, Sub_Label, Simulation_Source, Analysis_Status, Trace_Valid, Timed_Out, Local_Archive")

DATASET_WITH_KEYS = f"""(
  SELECT b.k_ecosystem AS Ecosystem, coalesce(b.package.Version, '') AS Version, coalesce(b.package.Name, '') AS Name,
         {_lists(lambda p: f"b.analysis['{p}']")}, 1 AS Label, s.Sub_Label, b.round AS Simulation_Source,
         b.Analysis_Status, b.Trace_Valid, b.timed_out AS Timed_Out, b.local_archive AS Local_Archive,
         b.k_ecosystem, b.k_name, b.k_version
  FROM {BEST} b JOIN {SUB_LABEL_OF_BEST} s USING (k_ecosystem, k_name, k_version)
  UNION ALL
  SELECT package.Ecosystem, package.Version, package.Name, {_lists(_struct_phase)}, 0, '', 'bigquery_benign',
         'not_applicable', true, false, '', k_ecosystem, k_name, k_version
  FROM {keyed("export_reports", "package.Ecosystem", "package.Name", "package.Version")} e
  WHERE NOT EXISTS (SELECT 1 FROM {BEST} b WHERE b.k_ecosystem = e.k_ecosystem AND b.k_name = e.k_name
                    AND b.k_version = e.k_version))"""

BUILD_LABELLED_DATASET = f"SELECT {_DATASET_COLUMNS} FROM {DATASET_WITH_KEYS}"

_SIZE = "coalesce(len({}), 0)"


def _feature_total(f: str) -> str:
    return " + ".join(_SIZE.format(f"{p}_{f}") for p in ("import", "install"))


_RECORDS = " + ".join(_SIZE.format(f"{p}_{f}") for p, f in _LISTS)

SNAPSHOT_COMPOSITION = f"""
WITH d AS (SELECT Label, Analysis_Status FROM {DATASET_WITH_KEYS})
SELECT 'total' AS measure, count(*)::BIGINT AS count, NULL::DOUBLE AS share FROM d
UNION ALL SELECT 'benign', count(*) FILTER (WHERE Label = 0), NULL FROM d
UNION ALL SELECT 'malicious', count(*) FILTER (WHERE Label = 1), NULL FROM d
UNION ALL SELECT 'malicious_share', NULL,
                 CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE Label = 1))::DOUBLE / count(*) END FROM d
UNION ALL SELECT 'status:' || Analysis_Status, count(*), NULL FROM d WHERE Label = 1 GROUP BY Analysis_Status"""

LABEL_DISTRIBUTION = f"""
WITH d AS (SELECT Ecosystem, Label, Sub_Label FROM {DATASET_WITH_KEYS})
SELECT 'total' AS dimension, '' AS value, count(*) AS row_count FROM d
UNION ALL SELECT 'Ecosystem', Ecosystem, count(*) FROM d WHERE Ecosystem IS NOT NULL GROUP BY Ecosystem
UNION ALL SELECT 'Label', Label::VARCHAR, count(*) FROM d GROUP BY Label
UNION ALL SELECT 'Sub_Label', Sub_Label, count(*) FROM d WHERE Sub_Label IS NOT NULL GROUP BY Sub_Label"""

ECOSYSTEMS_PER_LABEL = f"""
SELECT Label, count(DISTINCT Ecosystem) AS ecosystem_count FROM {DATASET_WITH_KEYS} GROUP BY Label"""

PACKAGE_COUNTS = f"""
WITH d AS (SELECT Ecosystem, Label, Sub_Label FROM {DATASET_WITH_KEYS})
SELECT 'sub_label' AS grouping, Sub_Label, NULL::INT AS Label, Ecosystem, count(*) AS Package_Count
FROM d WHERE Sub_Label IS NOT NULL AND Ecosystem IS NOT NULL GROUP BY Sub_Label, Ecosystem
UNION ALL
SELECT 'label', NULL, Label, Ecosystem, count(*) FROM d WHERE Ecosystem IS NOT NULL GROUP BY Label, Ecosystem"""

EVENT_VOLUME = f"""
WITH r AS (SELECT ({_RECORDS})::DOUBLE AS records, {", ".join(f"({_feature_total(f)})::DOUBLE AS n_{f}"
                                                             for f in ("Files", "Sockets", "Commands", "DNS"))}
           FROM {DATASET_WITH_KEYS} WHERE Label = 1)
SELECT 'reports' AS measure, CASE WHEN count(*) = 0 THEN NULL ELSE count(*)::DOUBLE END AS value FROM r
UNION ALL SELECT 'records', sum(records) FROM r
UNION ALL SELECT 'mean_per_report', avg(records) FROM r
UNION ALL SELECT 'median_per_report', median(records) FROM r
UNION ALL SELECT 'mean_Files', avg(n_Files) FROM r
UNION ALL SELECT 'mean_Sockets', avg(n_Sockets) FROM r
UNION ALL SELECT 'mean_Commands', avg(n_Commands) FROM r
UNION ALL SELECT 'mean_DNS', avg(n_DNS) FROM r"""

SUB_LABEL_COVERAGE = f"""
SELECT Ecosystem, count(*) AS rows, count(*) FILTER (WHERE Sub_Label <> '') AS labelled,
       (count(*) FILTER (WHERE Sub_Label <> ''))::DOUBLE / count(*) AS share
FROM {DATASET_WITH_KEYS} WHERE Label = 1 GROUP BY Ecosystem"""

COMMANDS_BY_ATTACK_TYPE = f"""
SELECT Sub_Label, count(*) AS reports, count(*) FILTER (WHERE coalesce(len(install_Commands), 0) > 0)
         AS with_install_commands,
       (count(*) FILTER (WHERE coalesce(len(install_Commands), 0) > 0))::DOUBLE / count(*) AS share
FROM {DATASET_WITH_KEYS} WHERE Label = 1 GROUP BY Sub_Label"""

EVENT_PROFILE_BY_LABEL = f"""
SELECT Label, k_ecosystem, count(*) AS reports,
       {", ".join(f"avg({_feature_total(f)})::DOUBLE AS mean_{f.lower()}" for f in ("Files", "Sockets", "Commands", "DNS"))}
FROM {DATASET_WITH_KEYS} GROUP BY Label, k_ecosystem"""

DATASET_CONSISTENCY = f"""
WITH d AS (SELECT * FROM {DATASET_WITH_KEYS}),
     per_key AS (SELECT k_ecosystem, k_name, k_version, bool_or(Label = 0) AS benign, bool_or(Label = 1) AS malicious,
                        count(*) FILTER (WHERE Label = 1) AS malicious_rows
                 FROM d GROUP BY ALL)
SELECT 'key_in_both_labels' AS "check", count(*) FILTER (WHERE benign AND malicious) AS violations FROM per_key
UNION ALL SELECT 'malicious_key_repeated', count(*) FILTER (WHERE malicious_rows > 1) FROM per_key
UNION ALL SELECT 'benign_not_applicable', count(*) FILTER (WHERE Label = 0 AND Analysis_Status <> 'not_applicable') FROM d
UNION ALL SELECT 'invalid_without_lists', count(*) FILTER (WHERE Label = 1 AND Trace_Valid AND ({_RECORDS}) = 0) FROM d"""

BENIGN_OVERLAP = f"""
SELECT e.k_ecosystem, e.k_name, e.k_version, count(*) AS export_rows
FROM {keyed("export_reports", "package.Ecosystem", "package.Name", "package.Version")} e
JOIN {BEST} b USING (k_ecosystem, k_name, k_version)
GROUP BY ALL"""

# --- taxonomy, catalogues and exports ---------------------------------------

ATTACK_PROFILE = """
SELECT attribute, value, count(*) AS row_count FROM (
  UNPIVOT (SELECT pkg_type, location, "function", attack_type, trigger_mechanism, hide FROM attack_metrics)
  ON pkg_type, location, "function", attack_type, trigger_mechanism, hide INTO NAME attribute VALUE value)
WHERE value IS NOT NULL AND value <> ''
GROUP BY attribute, value"""

EXPORT_REPEATS = """
SELECT row_number, count(*) AS copies, list_sort(list_distinct(list(chunk))) AS chunks
FROM export_reports GROUP BY row_number HAVING count(*) > 1"""

ADVISORY_CATALOGUE = """
SELECT advisory_id, affected[1].package.ecosystem AS ecosystem, affected[1].package.name AS name,
       coalesce(affected[1].versions[1], '') AS version
FROM advisories WHERE len(affected) > 0"""

LABEL_EXPORT_BY_CATALOGUE = f"""
SELECT row_number, package.Ecosystem AS Ecosystem, package.Name AS Name, package.Version AS Version,
       CASE WHEN EXISTS (SELECT 1 FROM ({ADVISORY_CATALOGUE}) c
                         WHERE c.ecosystem = package.Ecosystem AND c.name = package.Name
                           AND c.version = package.Version) THEN 1 ELSE 0 END AS Label
FROM export_reports"""

_ARCHIVE_NAME = "'^(.+)-([0-9.]+)\\.(tar\\.gz|zip|tgz|gem)$'"

FILENAME_CATALOGUE = f"""
SELECT file_id, CASE regexp_extract(f, {_ARCHIVE_NAME}, 3) WHEN 'tgz' THEN 'npm' WHEN 'zip' THEN 'packagist'
                     WHEN 'tar.gz' THEN 'pypi' WHEN 'gem' THEN 'rubygems' END AS ecosystem,
       regexp_extract(f, {_ARCHIVE_NAME}, 1) AS name, regexp_extract(f, {_ARCHIVE_NAME}, 2) AS version
FROM (SELECT file_id, regexp_extract(path, '[^/]*$') AS f FROM archive_files WHERE NOT is_symlink)
WHERE regexp_matches(f, {_ARCHIVE_NAME})"""

SCAN_ARCHIVES = """
SELECT file_id, root_rank, split_part(relative_path, '/', 1) AS ecosystem_dir,
       NOT is_symlink AND (lower(regexp_extract(relative_path, '[^/]*$')) SIMILAR TO '.*\\.(tgz|tar\\.gz|whl|zip|crate|gem)')
         AS is_archive,
       len(list_filter(string_split(relative_path, '/'), lambda s: starts_with(s, '_') OR starts_with(s, '.'))) > 0 AS hidden,
       length = 0 AS empty, is_symlink
FROM archive_files"""

EXPORT_PAGES = """
WITH o AS (SELECT row_number, row_number() OVER (ORDER BY row_number, created_ts) - 1 AS i,
                  count(*) OVER () AS n FROM export_reports)
SELECT row_number, 500 * (i // 500 + 1) AS page_end FROM o
WHERE 500 * (i // 500) < n - 500"""

INGEST_RUN_MANIFEST = f"""
SELECT attempt_seq AS seq, round, coalesce(timestamp_utc, '') AS timestamp_utc, ecosystem, name, version, source,
       local_archive, CASE WHEN regexp_full_match({strip_sql('returncode')}, '[+-]?\\d+')
                           THEN try_cast({strip_sql('returncode')} AS INT) END AS returncode,
       coalesce(lower(timed_out) = 'true', false) AS timed_out
FROM run_attempts"""

ADVISORY_REFERENCE_INDEX = f"""
WITH entries AS (
  SELECT advisory_id, a.package.ecosystem AS eco, a.package.name AS name, unnest(a.versions) AS version
  FROM (SELECT advisory_id, unnest(affected) AS a FROM advisories)),
keys AS (SELECT DISTINCT advisory_id, k_ecosystem, k_name, k_version FROM {keyed("entries", "eco", "name", "version")}),
urls AS (SELECT advisory_id, r.url FROM (SELECT advisory_id, unnest("references") AS r FROM advisories)
         WHERE r.url IS NOT NULL AND r.url <> '')
SELECT k_ecosystem, k_name, k_version,
       coalesce(list_sort(list_distinct(list(u.url) FILTER (WHERE u.url IS NOT NULL))), []) AS urls,
       coalesce(len(list_distinct(list(u.url) FILTER (WHERE u.url IS NOT NULL))), 0)::INT AS url_count
FROM keys k LEFT JOIN urls u USING (advisory_id)
GROUP BY k_ecosystem, k_name, k_version"""

REPEATED_REPORT_FILES = f"""
SELECT round, k_ecosystem, k_name, k_version, count(*) AS files, min(mtime) AS first_mtime, max(mtime) AS last_mtime,
       count(*) FILTER (WHERE Analysis_Status = 'completed') AS completed_files
FROM {keyed(f"(SELECT * FROM {GRADED} WHERE file_name LIKE '%.json')", "package.Ecosystem", "package.Name",
            "package.Version")}
GROUP BY ALL HAVING count(*) > 1"""

# --- archives, completion and planning ---------------------------------------

_PREFIX = ("regexp_replace(regexp_replace(ecosystem || '-' || name || '-' || version, '[/\\\\]', '__', 'g'), "
           "'[\\r\\n]', '_', 'g')")

_REQUESTS = f"""(SELECT * FROM {keyed(f"(SELECT *, {_PREFIX} AS prefix FROM {COORDINATES})",
                                        "ecosystem", "name", "version")})"""

_DONE_REPORTS = f"""(SELECT * , coalesce(package.Version, '') AS raw_version
  FROM {keyed('''(SELECT * FROM run_reports WHERE raw_text IS NULL AND package IS NOT NULL
                  AND file_name LIKE '%.json'
                  AND len(list_filter(map_values(analysis), lambda p: p.Status = 'completed')) > 0)''',
              "package.Ecosystem", "package.Name", "package.Version")})"""

_COMPLETED = f"""(SELECT q.*, EXISTS (
    SELECT 1 FROM {_DONE_REPORTS} r
    WHERE starts_with(r.file_name, q.prefix || '.') AND r.k_ecosystem = q.k_ecosystem AND r.k_name = q.k_name
      AND (q.version = '' OR r.raw_version = q.version)) AS completed
  FROM {_REQUESTS} q)"""

COMPLETED_FLAGS = f"SELECT request_seq, completed FROM {_COMPLETED}"

_PATH_FILES = """(SELECT path, seg[1] AS eco_dir, seg[len(seg) - 2] AS name_dir, seg[len(seg) - 1] AS version_dir,
         lname, regexp_replace(path, '/[^/]*$', '') AS dir
  FROM (SELECT path, string_split(relative_path, '/') AS seg, lower(regexp_extract(path, '[^/]*$')) AS lname
        FROM archive_files WHERE root_rank = 0 AND NOT is_symlink)
  WHERE len(seg) >= 4 AND (
     (seg[1] = 'npm' AND (ends_with(lname, '.tgz') OR ends_with(lname, '.tar.gz')))
     OR (seg[1] = 'pypi' AND (ends_with(lname, '.tar.gz') OR ends_with(lname, '.whl') OR ends_with(lname, '.zip')))
     OR (seg[1] = 'rubygems' AND ends_with(lname, '.gem'))
     OR (seg[1] = 'packagist' AND ends_with(lname, '.zip'))
     OR (seg[1] = 'crates.io' AND ends_with(lname, '.crate'))))"""

_PATH_NAMES = f"""(
  SELECT path, eco_dir, version_dir, lname, name_dir AS name FROM {_PATH_FILES}
  UNION ALL
  SELECT path, eco_dir, version_dir, lname,
         '@' || substr(name_dir, 2, strpos(name_dir, '_') - 2) || '/' || substr(name_dir, strpos(name_dir, '_') + 1)
  FROM {_PATH_FILES} WHERE eco_dir = 'npm' AND starts_with(name_dir, '@') AND strpos(name_dir, '_') > 0
  UNION ALL
  SELECT path, eco_dir, version_dir, lname,
         '@' || substr(name_dir, 1, strpos(name_dir, '__') - 1) || '/' || substr(name_dir, strpos(name_dir, '__') + 2)
  FROM {_PATH_FILES} WHERE eco_dir = 'npm' AND NOT starts_with(name_dir, '@') AND strpos(name_dir, '__') > 0
  UNION ALL
  SELECT f.path, f.eco_dir, f.version_dir, f.lname, s.name
  FROM {_PATH_FILES} f JOIN sidecars s ON regexp_replace(s.sidecar_path, '/[^/]*$', '') = f.dir
  WHERE s.name IS NOT NULL
  UNION ALL
  SELECT f.path, f.eco_dir, f.version_dir, f.lname, s.versions[f.version_dir].name
  FROM {_PATH_FILES} f JOIN sidecars s ON regexp_replace(s.sidecar_path, '/[^/]*$', '') = f.dir
  WHERE s.versions[f.version_dir].name IS NOT NULL)"""

_PYPI_WHEEL = "cp310-cp310-manylinux_2_17_x86_64.manylinux2014_x86_64.whl"

PATH_INDEX = f"""(SELECT k_ecosystem, k_name, k_version, path,
       row_number() OVER (PARTITION BY k_ecosystem, k_name, k_version ORDER BY
         CASE WHEN k_ecosystem <> 'pypi' THEN 0 WHEN ends_with(lname, '.tar.gz') THEN 0
              WHEN ends_with(lname, 'py3-none-any.whl') THEN 1 WHEN ends_with(lname, '{_PYPI_WHEEL}') THEN 2
              WHEN ends_with(lname, '.whl') THEN 3 ELSE 4 END, lname, path)::INT AS rank
  FROM (SELECT DISTINCT k_ecosystem, k_name, k_version, path, lname
        FROM {keyed(_PATH_NAMES, "eco_dir", "name", "version_dir")}))"""

ARCHIVE_PATH_INDEX = f"SELECT * FROM {PATH_INDEX}"

_RESOLVED = f"""(SELECT q.*, (SELECT p.path FROM {PATH_INDEX} p WHERE p.rank = 1 AND q.version <> ''
                               AND p.k_ecosystem = q.k_ecosystem AND p.k_name = q.k_name
                               AND p.k_version = q.k_version) AS archive_path
  FROM {_COMPLETED} q)"""

RESOLVE_ARCHIVES = f"SELECT request_seq, archive_path FROM {_RESOLVED}"

PLAN_SANDBOX_RUNS = f"""
SELECT request_seq, ecosystem, name, version, decision, source,
       CASE WHEN source = 'backstabbers' THEN archive_path ELSE '' END AS archive_path, repeated
FROM (SELECT *, CASE WHEN k_ecosystem NOT IN ('npm', 'pypi', 'rubygems', 'packagist', 'crates.io') THEN 'unsupported'
                     WHEN completed THEN 'already_completed' ELSE 'planned' END AS decision,
             CASE WHEN k_ecosystem NOT IN ('npm', 'pypi', 'rubygems', 'packagist', 'crates.io') OR completed THEN ''
                  WHEN archive_path IS NOT NULL THEN 'backstabbers' ELSE 'registry' END AS source,
             row_number() OVER (PARTITION BY k_ecosystem, k_name, k_version ORDER BY request_seq) > 1 AS repeated
      FROM {_RESOLVED})"""

# --- legacy build and comparisons ---------------------------------------------

_LEGACY_REPORTS = """(SELECT * FROM run_reports WHERE package IS NOT NULL AND file_name LIKE '%.json'
  AND raw_text IS NULL)"""

_PREFIX_LABELS = f"""(SELECT r.report_id,
       coalesce((SELECT CASE WHEN m.attack_type IS NULL OR m.attack_type = '' THEN NULL ELSE m.attack_type END
                 FROM attack_metrics m
                 WHERE starts_with(lower(r.package.Ecosystem), lower(m.pkg_type)) AND r.package.Name = m.name
                   AND (m.version IS NULL OR m.version = '' OR r.package.Version = m.version)
                 ORDER BY m.metric_seq DESC LIMIT 1),
                CASE WHEN EXISTS (SELECT 1 FROM attack_metrics m
                                  WHERE starts_with(lower(r.package.Ecosystem), lower(m.pkg_type))
                                    AND r.package.Name = m.name
                                    AND (m.version IS NULL OR m.version = '' OR r.package.Version = m.version))
                     THEN NULL ELSE '' END) AS Sub_Label
  FROM {_LEGACY_REPORTS} r)"""

SUB_LABELS_BY_PREFIX = f"SELECT * FROM {_PREFIX_LABELS}"

_LEGACY = f"""(
  SELECT package.Ecosystem AS Ecosystem, package.Version AS Version, package.Name AS Name,
         {_lists(_struct_phase)},
         CASE WHEN EXISTS (SELECT 1 FROM ({FILENAME_CATALOGUE}) c WHERE c.ecosystem = package.Ecosystem
                           AND c.name = package.Name AND c.version = package.Version) THEN 1 ELSE 0 END AS Label,
         NULL::VARCHAR AS Sub_Label
  FROM export_reports
  UNION ALL
  SELECT coalesce(r.package.Ecosystem, ''), coalesce(r.package.Version, ''), coalesce(r.package.Name, ''),
         {_lists(lambda p: f"r.analysis['{p}']")}, 1, l.Sub_Label
  FROM {_LEGACY_REPORTS} r JOIN {_PREFIX_LABELS} l USING (report_id))"""

BUILD_LEGACY_DATASET = f"SELECT * FROM {_LEGACY}"

LEGACY_CURRENT_DIFF = f"""
WITH cur AS (SELECT k_ecosystem, k_name, k_version, count(*) AS n, bool_or(Label = 1) AS mal
             FROM {DATASET_WITH_KEYS} GROUP BY ALL),
     leg AS (SELECT k_ecosystem, k_name, k_version, count(*) AS n, bool_or(Label = 1) AS mal
             FROM {keyed(_LEGACY, "Ecosystem", "Name", "Version")} GROUP BY ALL)
SELECT k_ecosystem, k_name, k_version, coalesce(cur.n, 0) AS current_rows, coalesce(leg.n, 0) AS legacy_rows,
       coalesce(cur.mal, false) AS current_malicious, coalesce(leg.mal, false) AS legacy_malicious
FROM cur FULL OUTER JOIN leg USING (k_ecosystem, k_name, k_version)"""

ADVISORY_TRACE_STATUS = f"""
SELECT a.advisory_id, d.k_ecosystem IS NOT NULL AS in_dataset, d.Analysis_Status, d.Simulation_Source
FROM {keyed(f"({ADVISORY_CATALOGUE})", "ecosystem", "name", "version")} a
LEFT JOIN (SELECT * FROM {DATASET_WITH_KEYS} WHERE Label = 1) d
  ON a.version <> '' AND d.k_ecosystem = a.k_ecosystem AND d.k_name = a.k_name AND d.k_version = a.k_version"""

_ROUND_BEST = f"""(SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY c.round, c.k_ecosystem, c.k_name, c.k_version
                                   ORDER BY c.score DESC, c.file_name, c.report_id) AS rn
    FROM {_CANDIDATES} c JOIN {LATEST} l USING (round, k_ecosystem, k_name, k_version))
  WHERE rn = 1)"""

ROUND_COMPARISON = f"""
SELECT a.k_ecosystem, a.k_name, a.k_version, a.Analysis_Status AS status_0, a.populated::INT AS populated_0,
       b.Analysis_Status AS status_1, b.populated::INT AS populated_1,
       CASE WHEN b.priority > a.priority THEN b.round ELSE a.round END AS kept_round,
       CASE WHEN b.priority > a.priority THEN b.score < a.score ELSE a.score < b.score END AS worse_kept
FROM {_ROUND_BEST} a JOIN {_ROUND_BEST} b USING (k_ecosystem, k_name, k_version)
WHERE a.priority = 0 AND b.priority = 1"""

NUMBER_ATTEMPTS = f"""
SELECT attempt_seq, prefix, CASE WHEN n = 1 THEN prefix ELSE prefix || '.' || n END AS result_name
FROM (SELECT attempt_seq, prefix, row_number() OVER (PARTITION BY round, prefix ORDER BY attempt_seq) AS n
      FROM (SELECT attempt_seq, round,
                   regexp_replace(regexp_replace({ecosystem_sql('ecosystem')} || '-' || {strip_sql('name')} || '-'
                                                 || {strip_sql('version')}, '[/\\\\]', '__', 'g'),
                                  '[\\r\\n]', '_', 'g') AS prefix
            FROM run_attempts))"""

EXPLODE_EVENTS = f"""
SELECT Ecosystem, Name, Version, Label, l.phase, l.event_type, (u.i - 1)::INT AS position, u.payload
FROM (SELECT Ecosystem, Name, Version, Label, unnest([{", ".join(
    f"{{'phase': '{p}', 'event_type': '{f}', 'items': {p}_{f}}}" for p, f in _LISTS)}]) AS l
      FROM {DATASET_WITH_KEYS}),
     LATERAL (SELECT unnest(generate_series(1, len(l.items))) AS i, unnest(l.items) AS payload) u"""

INSPECT_REPORTS = """
SELECT report_id, package.Ecosystem AS Ecosystem, package.Name AS Name, package.Version AS Version,
       map_from_entries(list_transform(map_entries(analysis), lambda e: {'k': e.key, 'v': e.value.Status}))
         AS statuses,
       analysis['install'].DNS AS install_DNS, analysis['install'].Sockets AS install_Sockets,
       analysis['install'].Commands AS install_Commands
FROM run_reports WHERE package IS NOT NULL"""

INGEST_ROUND_REPORTS = """
SELECT report_id, round, priority, file_name, mtime, package, analysis FROM run_reports
WHERE file_name LIKE '%.json' AND raw_text IS NULL AND package IS NOT NULL"""

APPEND_RUN_ATTEMPTS = """
SELECT attempt_seq, round, timestamp_utc, ecosystem, name, version, source, local_archive, returncode, timed_out
FROM run_attempts"""

RUN_SUMMARY = f"""
WITH plan AS ({PLAN_SANDBOX_RUNS}),
     admitted AS (SELECT DISTINCT c.round, c.k_ecosystem, c.k_name, c.k_version
                  FROM {_CANDIDATES} c JOIN {LATEST} l USING (round, k_ecosystem, k_name, k_version))
SELECT 'inspected' AS measure, count(*) AS count FROM plan
UNION ALL SELECT 'unsupported', count(*) FILTER (WHERE decision = 'unsupported') FROM plan
UNION ALL SELECT 'no_local_match', count(*) FILTER (WHERE decision = 'no_local_match') FROM plan
UNION ALL SELECT 'already_completed', count(*) FILTER (WHERE decision = 'already_completed') FROM plan
UNION ALL SELECT 'source_backstabbers', count(*) FILTER (WHERE source = 'backstabbers') FROM plan
UNION ALL SELECT 'source_registry', count(*) FILTER (WHERE source = 'registry') FROM plan
UNION ALL SELECT 'planned', count(*) FILTER (WHERE decision = 'planned') FROM plan
UNION ALL SELECT 'succeeded', count(*) FILTER (WHERE returncode = '0') FROM run_attempts
UNION ALL SELECT 'failed', count(*) FILTER (WHERE coalesce(returncode, '') <> '0') FROM run_attempts
UNION ALL SELECT 'admitted:' || round, count(*) FROM admitted GROUP BY round"""

ANALYSIS_BACKLOG = f"""
WITH keys AS (SELECT k_ecosystem, k_name, k_version FROM ({ADVISORY_REFERENCE_INDEX})
              WHERE k_version <> '' AND k_ecosystem IN ('npm', 'pypi', 'rubygems', 'packagist', 'crates.io')),
     asked AS (SELECT k_ecosystem AS ecosystem, k_name AS name, k_version AS version, k_ecosystem, k_name, k_version,
                      {_PREFIX} AS prefix FROM keys),
     requests AS (SELECT a.*, {fold_sql('a.name')} AS fold_name FROM asked a),
     embedded AS (SELECT k_ecosystem, k_name, k_version, count(*) AS reports
                  FROM {keyed("(SELECT * FROM run_reports WHERE package IS NOT NULL)",
                              "package.Ecosystem", "package.Name", "package.Version")}
                  GROUP BY ALL)
SELECT q.k_ecosystem, q.k_name, q.k_version, p.path IS NOT NULL AS has_archive, p.path AS archive_path,
       coalesce(e.reports, 0) AS reports
FROM requests q
LEFT JOIN (SELECT * FROM {PATH_INDEX} WHERE rank = 1) p USING (k_ecosystem, k_name, k_version)
LEFT JOIN embedded e USING (k_ecosystem, k_name, k_version)
WHERE NOT EXISTS (
    SELECT 1 FROM {_DONE_REPORTS} r
    WHERE starts_with(r.file_name, q.prefix || '.') AND r.k_ecosystem = q.k_ecosystem
      AND r.k_name = CASE WHEN q.k_ecosystem = 'pypi' THEN regexp_replace(q.fold_name, '[-_.]+', '-', 'g')
                          ELSE q.fold_name END
      AND r.raw_version = q.version)"""

# --- lookup URLs -------------------------------------------------------------

_REGISTRY_URLS = {
    "npm": "'https://registry.npmjs.org/' || n_at || '/' || v",
    "pypi": "'https://pypi.org/pypi/' || n_at || '/' || v || '/json'",
    "rubygems": "'https://rubygems.org/api/v2/rubygems/' || n_at || '/versions/' || v || '.json'",
    "crates.io": "'https://crates.io/api/v1/crates/' || n_at || '/' || v",
}
_AGGREGATOR_HOSTS = {"npm": "npmjs.org", "pypi": "pypi.org", "rubygems": "rubygems.org", "crates.io": "crates.io",
                     "nuget": "nuget.org"}

METADATA_URLS = f"""
SELECT request_seq,
       CASE ecosystem {" ".join(f"WHEN '{e}' THEN {u}" for e, u in _REGISTRY_URLS.items())} ELSE '' END
         AS registry_metadata_url,
       CASE ecosystem {" ".join(
           f"WHEN '{e}' THEN 'https://packages.ecosyste.ms/api/v1/registries/{h}/packages/' || n || '/versions/' || v"
           for e, h in _AGGREGATOR_HOSTS.items())} ELSE '' END AS ecosystems_url
FROM (SELECT request_seq, ecosystem, url_encode(name) AS n, replace(url_encode(name), '%40', '@') AS n_at,
             url_encode(version) AS v
      FROM {COORDINATES})"""

# --- contacted hosts -----------------------------------------------------------

_HOST_ITEMS = " UNION ALL ".join(
    f"SELECT k_ecosystem, k_name, k_version, '{p}_{f}' AS list, unnest(generate_series(1, len({p}_{f}))) AS pos, "
    f"unnest({p}_{f}) AS item FROM mal"
    for p in ("import", "install") for f in ("DNS", "Sockets"))

TOP_CONTACTED_HOSTS = f"""
WITH mal AS (SELECT * FROM {DATASET_WITH_KEYS} WHERE Label = 1),
     items AS ({_HOST_ITEMS}),
     named AS (SELECT k_ecosystem, k_name, k_version, list, pos,
                      unnest(CASE WHEN NOT json_valid(item) OR json_type(item) <> 'OBJECT' THEN []
                                  WHEN ends_with(list, '_DNS') THEN json_extract_string(item, '$.Queries[*].Hostname')
                                  ELSE json_extract_string(item, '$.Hostnames[*]') END) AS raw_host
               FROM items),
     mentions AS (SELECT DISTINCT k_ecosystem, k_name, k_version, list, pos,
                         lower({strip_sql('raw_host')}) AS host
                  FROM named WHERE raw_host IS NOT NULL),
     per_host AS (SELECT host, count(DISTINCT (k_ecosystem, k_name, k_version)) AS packages, count(*) AS events
                  FROM mentions WHERE host <> '' GROUP BY host)
SELECT (row_number() OVER (ORDER BY packages DESC, host))::INT AS rank, host, packages, events
FROM per_host ORDER BY packages DESC, host LIMIT 20"""

# --- metadata leads ------------------------------------------------------------


def _json_string(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN nullif(json_extract_string({doc}, '{path}'), '') END"


_LEAD_PATHS = {
    "repository_url": ("$.repository_url", "$.repository.url", "$.info.project_url", "$.info.home_page",
                       "$.metadata.repository"),
    "artifact_url": ("$.download_url", "$.archive_url", "$.dist.tarball", "$.crate.dl_path"),
    "published_integrity": ("$.integrity", "$.sha256", "$.dist.integrity", "$.dist.shasum"),
}

METADATA_LEADS = f"""
WITH raw AS (SELECT response_id, k_ecosystem, status,
                    CASE WHEN json_valid(body) THEN body::JSON END AS doc
             FROM {keyed("registry_responses", "ecosystem", "name", "version")}),
     r AS (SELECT response_id, k_ecosystem, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS body,
                  coalesce(status = 200 AND json_type(doc) = 'OBJECT', false) AS usable
           FROM raw),
     parsed AS (SELECT *, {", ".join(
         f"coalesce({', '.join(_json_string('body', p) for p in paths)}) AS first_{name}"
         for name, paths in _LEAD_PATHS.items())},
                       CASE WHEN json_type(body, '$.urls') = 'ARRAY'
                            THEN list_filter(json_extract(body, '$.urls[*]'), lambda x: json_type(x) = 'OBJECT')
                            ELSE [] END AS objs
                FROM r WHERE usable),
     selected AS (SELECT *, coalesce(list_filter(objs, lambda x: json_type(x, '$.packagetype') = 'VARCHAR'
                                                 AND json_extract_string(x, '$.packagetype') = 'sdist')[1],
                                     objs[1]) AS sel
                  FROM parsed),
     project AS (SELECT p.response_id, (array_agg(e.value ORDER BY e.id))[1] AS repo
                 FROM parsed p, json_each(p.body, '$.info.project_urls') e
                 WHERE json_type(p.body, '$.info') = 'OBJECT' AND json_type(p.body, '$.info.project_urls') = 'OBJECT'
                   AND e.type = 'VARCHAR' AND regexp_matches(lower(e.key), 'source|repository|code')
                 GROUP BY p.response_id),
     leads AS (
       SELECT s.response_id,
              coalesce(first_repository_url,
                       CASE WHEN k_ecosystem = 'pypi' THEN coalesce(json_extract_string(pr.repo, '$'), '') END, '')
                AS repository_url,
              coalesce(first_artifact_url,
                       CASE WHEN k_ecosystem = 'pypi' AND json_type(sel, '$.url') = 'VARCHAR'
                            THEN json_extract_string(sel, '$.url') END, '') AS artifact_url,
              coalesce(first_published_integrity,
                       CASE WHEN k_ecosystem = 'pypi' AND json_type(sel, '$.digests') = 'OBJECT'
                                 AND json_type(sel, '$.digests.sha256') = 'VARCHAR'
                            THEN json_extract_string(sel, '$.digests.sha256') END, '') AS published_integrity
       FROM selected s LEFT JOIN project pr USING (response_id))
SELECT r.response_id, coalesce(l.repository_url, '') AS repository_url, coalesce(l.artifact_url, '') AS artifact_url,
       coalesce(l.published_integrity, '') AS published_integrity
FROM r LEFT JOIN leads l USING (response_id)"""
