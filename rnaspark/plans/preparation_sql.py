"""DuckDB SQL stating what the preparation jobs return, over views named as
the tables. It works one row per base position (no array logic shared with
the Spark jobs), so it serves as an independent check of them.

Reactivity columns are packed in table column order, which for the
measurement tables is position order.
"""

# Accepted, passing rows with their packed values; one row per position;
# the kept row per (sequence_id, experiment_type); the chosen structure per
# sequence; joined rows; residues; examples.
_PREPARED = """
acc AS (
  SELECT row_number() OVER () AS rid, sequence_id, experiment_type, sequence,
         list_value(*COLUMNS('^reactivity_[0-9]+$')) AS vals
  FROM profiles
  WHERE experiment_type IN ('2A3_MaP', 'DMS_MaP') AND SN_filter = 1
),
cells AS (
  SELECT a.rid, g.p, a.vals[g.p] AS val
  FROM acc a, (SELECT rid, unnest(range(1, length(sequence) + 1)) AS p FROM acc) g
  WHERE a.rid = g.rid
),
ranked AS (
  SELECT rid, count(val) AS n,
         list({'k': val IS NOT NULL, 'v': coalesce(val, 0)} ORDER BY p) AS v
  FROM cells GROUP BY rid
),
kept AS (
  SELECT a.sequence_id, a.experiment_type,
         arg_max(a.rid, {'n': coalesce(r.n, 0),
                         'v': coalesce(r.v, []::STRUCT(k BOOLEAN, v FLOAT)[]),
                         's': a.sequence}) AS rid
  FROM acc a LEFT JOIN ranked r ON r.rid = a.rid
  GROUP BY a.sequence_id, a.experiment_type
),
chosen AS (
  SELECT sequence,
         arg_min(hotknots, {'r': CASE source WHEN 'fold_a' THEN 1 WHEN 'fold_b' THEN 2
                                             WHEN 'fold_c' THEN 3 WHEN 'fold_d' THEN 4 ELSE 99 END,
                            'h': hotknots}) AS hotknots
  FROM structures GROUP BY sequence
),
joined AS (
  SELECT k.sequence_id, k.experiment_type, a.sequence, c.hotknots, k.rid
  FROM kept k JOIN acc a ON a.rid = k.rid JOIN chosen c ON c.sequence = a.sequence
),
residues AS (
  SELECT j.sequence_id, j.experiment_type, c.p::INTEGER AS position,
         (CASE substr(j.sequence, c.p, 1) WHEN 'A' THEN 1 WHEN 'C' THEN 2 WHEN 'U' THEN 3 WHEN 'G' THEN 4 END)::INTEGER
           AS nucleotide,
         (CASE WHEN substr(j.hotknots, c.p, 1) = '.' THEN 0
               WHEN substr(j.hotknots, c.p, 1) IN ('(', ')') THEN 1
               WHEN substr(j.hotknots, c.p, 1) IN ('{', '}') THEN 2
               WHEN substr(j.hotknots, c.p, 1) IN ('[', ']') THEN 3
               WHEN substr(j.hotknots, c.p, 1) IN ('<', '>') THEN 4
               WHEN substr(j.hotknots, c.p, 1) IN ('A', 'a') THEN 5
               WHEN substr(j.hotknots, c.p, 1) IN ('B', 'b') THEN 6 END)::INTEGER AS pairing,
         (CASE WHEN c.val < 0 THEN 0 ELSE c.val END)::FLOAT AS reactivity
  FROM joined j JOIN cells c ON c.rid = j.rid
  WHERE c.p >= 27
),
examples AS (
  SELECT sequence_id, experiment_type,
         list({'nucleotide': nucleotide, 'pairing': pairing} ORDER BY position) AS tokens,
         list(reactivity ORDER BY position) AS reactivity,
         count(*)::INTEGER AS length,
         CASE WHEN ('0x' || substr(md5('1357:' || sequence_id), 1, 8))::BIGINT % 100 < 80
              THEN 'train' ELSE 'val' END AS split
  FROM residues GROUP BY sequence_id, experiment_type
)"""

PREPARED_CTES = "WITH " + _PREPARED.strip()

EXAMPLES_SQL = PREPARED_CTES + """
SELECT sequence_id, experiment_type, tokens, reactivity, length, split FROM examples"""

RESIDUES_SQL = PREPARED_CTES + """
SELECT sequence_id, experiment_type, position, nucleotide, pairing, reactivity FROM residues"""

PACKED_PROFILES_SQL = """
WITH packed AS (SELECT *, list_value(*COLUMNS('^reactivity_[0-9]+$')) AS vals FROM profiles)
SELECT sequence_id, sequence, experiment_type, SN_filter,
       list_transform(range(1, length(sequence) + 1), lambda p: vals[p]) AS reactivity
FROM packed"""

QUALITY_SUMMARY_SQL = """
WITH packed AS (SELECT *, list_value(*COLUMNS('^reactivity_[0-9]+$')) AS vals FROM profiles)
SELECT experiment_type, dataset_name,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE SN_filter > 0)::BIGINT AS passing,
       count(*) FILTER (WHERE SN_filter <= 0)::BIGINT AS failing,
       count(*) FILTER (WHERE SN_filter IS NULL)::BIGINT AS missing_filter,
       count(DISTINCT sequence_id)::BIGINT AS distinct_sequences,
       avg(signal_to_noise)::DOUBLE AS mean_signal_to_noise,
       sum(len(list_filter(vals, lambda x: x IS NOT NULL)))::BIGINT AS measured_positions
FROM packed GROUP BY experiment_type, dataset_name"""

QUARANTINE_REPORT_SQL = """
SELECT sequence_id, experiment_type, min(sequence) AS sequence, count(*)::BIGINT AS rows
FROM profiles
WHERE experiment_type IS NULL OR experiment_type NOT IN ('2A3_MaP', 'DMS_MaP')
GROUP BY sequence_id, experiment_type"""

INVALID_SEQUENCES_SQL = """
WITH s AS (SELECT sequence, count(*)::BIGINT AS profiles FROM profiles GROUP BY sequence),
bad AS (SELECT sequence, profiles, regexp_replace(sequence, '[ACGU]', '', 'g') AS rest FROM s
        WHERE regexp_matches(sequence, '[^ACGU]'))
SELECT sequence, length(rest)::INTEGER AS bad_symbols,
       (SELECT min(i) FROM range(1, length(sequence) + 1) t(i)
        WHERE substr(sequence, i::INTEGER, 1) NOT IN ('A', 'C', 'G', 'U'))::INTEGER AS first_bad_position,
       array_to_string(list_sort(list_distinct(string_split(rest, ''))), '') AS kinds,
       profiles
FROM bad"""

DUPLICATE_PROFILES_SQL = """
WITH acc AS (SELECT *, list_value(*COLUMNS('^reactivity_[0-9]+$')) AS vals FROM profiles
             WHERE experiment_type IN ('2A3_MaP', 'DMS_MaP')),
measured AS (
  SELECT * EXCLUDE (vals),
         len(list_filter(list_transform(range(1, length(sequence) + 1), lambda p: vals[p]),
                         lambda x: x IS NOT NULL)) AS n
  FROM acc
),
distinct_rows AS (SELECT *, count(*) AS copies FROM measured GROUP BY ALL)
SELECT sequence_id, experiment_type,
       sum(copies)::BIGINT AS copies,
       count(*)::BIGINT AS distinct_measurements,
       max(n)::INTEGER AS kept_measured,
       sum(CASE WHEN SN_filter = 1 THEN copies ELSE 0 END)::BIGINT AS passing_copies
FROM distinct_rows
GROUP BY sequence_id, experiment_type
HAVING sum(copies) >= 2"""

EXPERIMENT_COVERAGE_SQL = """
WITH per_id AS (
  SELECT sequence_id,
         bool_or(experiment_type = '2A3_MaP') AS m2, bool_or(experiment_type = 'DMS_MaP') AS md,
         coalesce(bool_or(experiment_type = '2A3_MaP' AND SN_filter = 1), false) AS p2,
         coalesce(bool_or(experiment_type = 'DMS_MaP' AND SN_filter = 1), false) AS pd
  FROM profiles WHERE experiment_type IN ('2A3_MaP', 'DMS_MaP') GROUP BY sequence_id
)
SELECT CASE WHEN m2 AND md THEN 'both' WHEN m2 THEN '2A3_only' ELSE 'DMS_only' END AS measured_in,
       CASE WHEN p2 AND pd THEN 'both' WHEN p2 THEN '2A3_only' WHEN pd THEN 'DMS_only' ELSE 'none' END
         AS passing_in,
       count(*)::BIGINT AS sequences
FROM per_id GROUP BY ALL"""

CHOSEN_STRUCTURES_SQL = """
WITH ranked AS (
  SELECT sequence, hotknots, source,
         CASE source WHEN 'fold_a' THEN 1 WHEN 'fold_b' THEN 2 WHEN 'fold_c' THEN 3
                     WHEN 'fold_d' THEN 4 ELSE 99 END AS r
  FROM structures
)
SELECT sequence,
       arg_min(hotknots, {'r': r, 'h': hotknots}) AS hotknots,
       arg_min(source, {'r': r, 'h': hotknots}) AS source,
       min(r)::INTEGER AS source_rank,
       count(DISTINCT hotknots)::INTEGER AS candidates
FROM ranked GROUP BY sequence"""

STRUCTURE_CONFLICTS_SQL = """
WITH t AS (SELECT DISTINCT sequence, source, hotknots FROM structures),
per_source AS (SELECT sequence, source, min(hotknots) AS hotknots, count(*)::INTEGER AS variants
               FROM t GROUP BY sequence, source),
conflicted AS (SELECT sequence FROM t GROUP BY sequence HAVING count(DISTINCT hotknots) >= 2),
pick AS (
  SELECT sequence, arg_min(source, CASE source WHEN 'fold_a' THEN 1 WHEN 'fold_b' THEN 2 WHEN 'fold_c' THEN 3
                                               WHEN 'fold_d' THEN 4 ELSE 99 END) AS chosen_source
  FROM per_source GROUP BY sequence
),
pairs AS (
  SELECT p.sequence, p.source, p.hotknots, p.variants, p.source = k.chosen_source AS chosen,
         c.hotknots AS chosen_hotknots
  FROM per_source p JOIN conflicted USING (sequence) JOIN pick k USING (sequence)
  JOIN per_source c ON c.sequence = p.sequence AND c.source = k.chosen_source
)
SELECT sequence, source, hotknots, variants, chosen,
       (SELECT count(*) FROM range(1, greatest(length(hotknots), length(chosen_hotknots)) + 1) g(i)
        WHERE substr(hotknots, i::INTEGER, 1) IS DISTINCT FROM substr(chosen_hotknots, i::INTEGER, 1))::INTEGER
         AS differing_positions
FROM pairs"""

MALFORMED_STRUCTURES_SQL = """
WITH t AS (SELECT DISTINCT sequence, source, hotknots FROM structures),
f AS (SELECT *, length(hotknots) <> length(sequence) AS bad_len,
             regexp_matches(hotknots, '[^.()\\[\\]{}<>AaBb]') AS bad_sym FROM t)
SELECT sequence, source, hotknots,
       CASE WHEN bad_len AND bad_sym THEN 'both' WHEN bad_len THEN 'length' ELSE 'alphabet' END AS problem,
       (length(hotknots) - length(sequence))::INTEGER AS delta
FROM f WHERE bad_len OR bad_sym"""

PAIRING_CLASS_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT sequence, source, hotknots FROM structures),
chars AS (
  SELECT sequence, source, hotknots,
         CASE WHEN ch = '.' THEN 0 WHEN ch IN ('(', ')') THEN 1 WHEN ch IN ('{', '}') THEN 2
              WHEN ch IN ('[', ']') THEN 3 WHEN ch IN ('<', '>') THEN 4 WHEN ch IN ('A', 'a') THEN 5
              WHEN ch IN ('B', 'b') THEN 6 END AS pairing
  FROM (SELECT *, unnest(string_split(hotknots, '')) AS ch FROM t WHERE length(hotknots) > 0)
)
SELECT source, pairing::INTEGER AS pairing, count(*)::BIGINT AS symbols,
       count(DISTINCT (sequence, hotknots))::BIGINT AS structures
FROM chars GROUP BY source, pairing"""

UNMATCHED_PROFILES_SQL = """
WITH s AS (SELECT DISTINCT sequence FROM structures),
lost AS (
  SELECT sequence_id, experiment_type, min(sequence) AS sequence FROM profiles p
  WHERE experiment_type IN ('2A3_MaP', 'DMS_MaP') AND SN_filter = 1
    AND NOT EXISTS (SELECT 1 FROM s WHERE s.sequence = p.sequence)
  GROUP BY sequence_id, experiment_type
),
unused AS (SELECT sequence FROM s WHERE NOT EXISTS (SELECT 1 FROM profiles p WHERE p.sequence = s.sequence))
SELECT 'profile' AS side, sequence_id, experiment_type, sequence FROM lost
UNION ALL
SELECT 'structure' AS side, NULL::VARCHAR, NULL::VARCHAR, sequence FROM unused"""

# Every pair of an unpaired and a paired position is judged by ranks: equal values share their mean rank.
STRUCTURE_SOURCE_RANKS_SQL = PREPARED_CTES + """,
folded AS (SELECT source, sequence, min(hotknots) AS hotknots FROM structures GROUP BY source, sequence),
compared AS (
  SELECT k.experiment_type, f.source, greatest(c.val, 0)::DOUBLE AS value, substr(f.hotknots, c.p, 1) = '.' AS free
  FROM kept k JOIN acc a ON a.rid = k.rid JOIN folded f ON f.sequence = a.sequence JOIN cells c ON c.rid = k.rid
  WHERE c.p >= 27 AND c.val IS NOT NULL AND length(f.hotknots) >= c.p AND contains('.()[]{}<>AaBb', substr(f.hotknots, c.p, 1))
),
ranks AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY experiment_type, source, value) - 1) / 2.0 AS mean_rank
  FROM compared WINDOW w AS (PARTITION BY experiment_type, source ORDER BY value)
),
judged AS (
  SELECT experiment_type, source, count(*) FILTER (free) AS unpaired, count(*) FILTER (NOT free) AS paired,
         avg(value) FILTER (free) AS mean_unpaired, avg(value) FILTER (NOT free) AS mean_paired,
         sum(mean_rank::DOUBLE) FILTER (free) AS rank_sum
  FROM ranks GROUP BY experiment_type, source
),
scored AS (
  SELECT *, CASE WHEN unpaired > 0 AND paired > 0
                 THEN (rank_sum - unpaired * (unpaired + 1) / 2.0) / (unpaired::DOUBLE * paired) END AS auc FROM judged
)
SELECT experiment_type, source, unpaired, paired, mean_unpaired, mean_paired, auc,
       row_number() OVER (PARTITION BY experiment_type ORDER BY auc DESC NULLS LAST, source)::INTEGER AS place FROM scored"""
