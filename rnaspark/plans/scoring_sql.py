"""DuckDB SQL stating what the scoring jobs return, one row per output id or
per (sequence, experiment), over views named as the tables."""

# Latest attempt per (sequence_id, experiment_type): latest scored_at, then
# the smaller prediction list (NULL entries lowest).
_LATEST = """
attempts_ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY sequence_id, experiment_type
                            ORDER BY scored_at DESC,
                                     list_transform(prediction, lambda x: {'k': x IS NOT NULL, 'v': coalesce(x, 0)}) ASC,
                                     model_id ASC) AS rn,
         count(*) OVER (PARTITION BY sequence_id, experiment_type) AS n
  FROM model_outputs
),
latest AS (
  SELECT sequence_id, experiment_type, prediction, model_id, scored_at, n::INTEGER AS attempts
  FROM attempts_ranked WHERE rn = 1
)"""

_SHARDS = """
numbered AS (SELECT sequence_id, (row_number() OVER (ORDER BY id_min, sequence_id) - 1)::BIGINT AS idx,
                    count(*) OVER () AS n FROM test_sequences),
shards AS (SELECT sequence_id, idx, least(idx // greatest(n // 24, 1), 23)::INTEGER AS shard FROM numbered)"""

LATEST_SCORES_SQL = "WITH " + _LATEST.strip() + """
SELECT l.sequence_id, l.experiment_type, l.model_id, l.scored_at, l.attempts,
       l.prediction[1:length(t.sequence)] AS prediction
FROM latest l JOIN test_sequences t USING (sequence_id)"""

FLATTEN_PREDICTIONS_SQL = "WITH " + _LATEST.strip() + """
SELECT (t.id_min + p - 1)::BIGINT AS id, l.experiment_type, l.prediction[p]::FLOAT AS prediction
FROM latest l JOIN test_sequences t USING (sequence_id), range(1, length(t.sequence) + 1) r(p)"""

SUBMISSION_SQL = "WITH " + _LATEST.strip() + """,
ids AS (SELECT sequence_id, id_min, length(sequence) AS len, unnest(range(id_min, id_max + 1)) AS id
        FROM test_sequences)
SELECT i.id::BIGINT AS id,
       (CASE WHEN i.id - i.id_min + 1 <= i.len THEN d.prediction[(i.id - i.id_min + 1)::INTEGER] END)::FLOAT
         AS reactivity_DMS_MaP,
       (CASE WHEN i.id - i.id_min + 1 <= i.len THEN a.prediction[(i.id - i.id_min + 1)::INTEGER] END)::FLOAT
         AS reactivity_2A3_MaP
FROM ids i
LEFT JOIN latest d ON d.sequence_id = i.sequence_id AND d.experiment_type = 'DMS_MaP'
LEFT JOIN latest a ON a.sequence_id = i.sequence_id AND a.experiment_type = '2A3_MaP'"""

MERGED_SCORES_SQL = "WITH " + _LATEST.strip() + """
SELECT l.sequence_id, l.experiment_type, p::INTEGER AS position, (t.id_min + p - 1)::BIGINT AS id,
       l.prediction[p]::FLOAT AS prediction, l.scored_at
FROM latest l JOIN test_sequences t USING (sequence_id), range(1, length(t.sequence) + 1) r(p)"""

ASSIGN_SHARDS_SQL = "WITH " + _SHARDS.strip() + """
SELECT sequence_id, idx, shard FROM shards"""

EXPAND_OUTPUT_IDS_SQL = """
SELECT id::BIGINT AS id, sequence_id, (id - id_min + 1)::INTEGER AS position,
       CASE WHEN id - id_min + 1 <= length(sequence) THEN substr(sequence, (id - id_min + 1)::INTEGER, 1) END AS base
FROM (SELECT *, unnest(range(id_min, id_max + 1)) AS id FROM test_sequences)"""

RESCORE_MISSING_SQL = "WITH " + _SHARDS.strip() + """,
wanted AS (SELECT s.sequence_id, e.experiment_type, s.shard
           FROM shards s, (VALUES ('DMS_MaP'), ('2A3_MaP')) e(experiment_type))
SELECT w.sequence_id, w.experiment_type, w.shard FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM model_outputs m
                  WHERE m.sequence_id = w.sequence_id AND m.experiment_type = w.experiment_type)"""

SCORING_AUDIT_SQL = "WITH " + _SHARDS.strip() + """,
wanted AS (SELECT s.sequence_id, e.experiment_type, s.shard
           FROM shards s, (VALUES ('DMS_MaP'), ('2A3_MaP')) e(experiment_type)),
attempts AS (SELECT sequence_id, experiment_type, count(*) AS n, max(scored_at) AS t
             FROM model_outputs GROUP BY ALL)
SELECT w.shard, w.experiment_type, count(*)::BIGINT AS sequences,
       count(*) FILTER (WHERE a.n >= 1)::BIGINT AS scored,
       count(*) FILTER (WHERE a.n >= 2)::BIGINT AS rescored,
       max(a.t) AS last_scored_at
FROM wanted w LEFT JOIN attempts a USING (sequence_id, experiment_type)
GROUP BY w.shard, w.experiment_type"""

SUBMISSION_COVERAGE_SQL = "WITH " + _LATEST.strip() + """,
ids AS (SELECT sequence_id, id_min, length(sequence) AS len, unnest(range(id_min, id_max + 1)) AS id
        FROM test_sequences),
sub AS (
  SELECT i.id,
         CASE WHEN i.id - i.id_min + 1 <= i.len THEN d.prediction[(i.id - i.id_min + 1)::INTEGER] END AS dms,
         CASE WHEN i.id - i.id_min + 1 <= i.len THEN a.prediction[(i.id - i.id_min + 1)::INTEGER] END AS a2a3
  FROM ids i
  LEFT JOIN latest d ON d.sequence_id = i.sequence_id AND d.experiment_type = 'DMS_MaP'
  LEFT JOIN latest a ON a.sequence_id = i.sequence_id AND a.experiment_type = '2A3_MaP'
)
SELECT (SELECT coalesce(sum(id_max - id_min + 1), 0) FROM test_sequences)::BIGINT AS expected_ids,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE dms IS NULL)::BIGINT AS missing_dms,
       count(*) FILTER (WHERE a2a3 IS NULL)::BIGINT AS missing_2a3,
       count(*) FILTER (WHERE isnan(dms) OR isinf(dms) OR isnan(a2a3) OR isinf(a2a3))::BIGINT AS non_finite
FROM sub"""

TEST_LENGTH_HISTOGRAM_SQL = """
SELECT length(sequence)::INTEGER AS length, count(*)::BIGINT AS sequences,
       sum(id_max - id_min + 1)::BIGINT AS ids,
       count(*) FILTER (WHERE regexp_matches(sequence, '[^ACGU]'))::BIGINT AS with_unknown
FROM test_sequences GROUP BY 1"""

VALIDATE_TEST_SEQUENCES_SQL = """
SELECT sequence_id, 'length' AS problem, NULL::VARCHAR AS other_id FROM test_sequences
WHERE id_max - id_min + 1 <> length(sequence)
UNION ALL
SELECT sequence_id, 'order', NULL FROM test_sequences WHERE id_max < id_min
UNION ALL
SELECT sequence_id, 'alphabet', NULL FROM test_sequences WHERE regexp_matches(sequence, '[^ACGU]')
UNION ALL
SELECT a.sequence_id, 'overlap', b.sequence_id FROM test_sequences a JOIN test_sequences b
  ON a.sequence_id <> b.sequence_id AND a.id_min <= b.id_max AND b.id_min <= a.id_max
 AND a.id_min <= a.id_max AND b.id_min <= b.id_max"""

PURINE_PYRIMIDINE_SQL = """
SELECT sequence_id,
       list_transform(string_split(sequence, ''),
                      lambda c: CASE WHEN c IN ('A', 'G', 'P') THEN [1.0, 0.0]::FLOAT[]
                                WHEN c IN ('C', 'U', 'Y') THEN [0.0, 1.0]::FLOAT[]
                                ELSE [0.0, 0.0]::FLOAT[] END) AS features
FROM test_sequences"""

SHARDED_SUBMISSION_SQL = "WITH " + _LATEST.strip() + ",\n" + _SHARDS.strip() + """,
ids AS (SELECT t.sequence_id, t.id_min, length(t.sequence) AS len, s.shard,
               unnest(range(t.id_min, t.id_max + 1)) AS id
        FROM test_sequences t JOIN shards s USING (sequence_id))
SELECT i.id::BIGINT AS id, i.shard,
       (CASE WHEN i.id - i.id_min + 1 <= i.len THEN d.prediction[(i.id - i.id_min + 1)::INTEGER] END)::FLOAT
         AS reactivity_DMS_MaP,
       (CASE WHEN i.id - i.id_min + 1 <= i.len THEN a.prediction[(i.id - i.id_min + 1)::INTEGER] END)::FLOAT
         AS reactivity_2A3_MaP
FROM ids i
LEFT JOIN latest d ON d.sequence_id = i.sequence_id AND d.experiment_type = 'DMS_MaP'
LEFT JOIN latest a ON a.sequence_id = i.sequence_id AND a.experiment_type = '2A3_MaP'"""

# What the default weights predict for a character and the one after it.
_WEIGHTS = """
weights AS (SELECT * FROM (VALUES ('A', 0.6, 0.5), ('C', 0.5, 0.3), ('G', 0.1, 0.4), ('U', 0.2, 0.35)) w(base, dms, a2a3)),
bases AS (SELECT t.sequence_id, (t.id_min + r.p - 1)::BIGINT AS id, r.p, substr(t.sequence, r.p, 1) AS base,
                 substr(t.sequence, r.p + 1, 1) AS next_base
          FROM test_sequences t, range(1, length(t.sequence) + 1) r(p)),
predicted AS (SELECT b.sequence_id, b.id, b.p,
                     (coalesce(o.dms, 0)::DOUBLE + coalesce(n.dms, 0)::DOUBLE / 10)::FLOAT AS dms,
                     (coalesce(o.a2a3, 0)::DOUBLE + coalesce(n.a2a3, 0)::DOUBLE / 10)::FLOAT AS a2a3
              FROM bases b LEFT JOIN weights o ON o.base = b.base LEFT JOIN weights n ON n.base = b.next_base)"""

PREDICTED_SUBMISSION_SQL = "WITH " + _WEIGHTS.strip() + """
SELECT id, dms AS "reactivity_DMS_MaP", a2a3 AS "reactivity_2A3_MaP" FROM predicted"""

PREDICTED_SHARDS_SQL = "WITH " + _WEIGHTS.strip() + "," + _SHARDS + """
SELECT s.shard, p.id, p.dms, p.a2a3 FROM predicted p JOIN shards s USING (sequence_id)"""

COMPLETE_SUBMISSION_SQL = "WITH " + _WEIGHTS.strip() + """,
whole AS (SELECT m.sequence_id, m.experiment_type, m.prediction,
                 row_number() OVER (PARTITION BY m.sequence_id, m.experiment_type ORDER BY m.scored_at DESC,
                   list_transform(m.prediction, lambda x: {'k': x IS NOT NULL, 'v': coalesce(x, 0)}) DESC) AS rn
          FROM model_outputs m JOIN test_sequences t USING (sequence_id) WHERE len(m.prediction) >= length(t.sequence)),
kept AS (SELECT * FROM whole WHERE rn = 1)
SELECT p.id, CASE WHEN d.sequence_id IS NULL THEN p.dms ELSE d.prediction[p.p] END::FLOAT AS "reactivity_DMS_MaP",
       CASE WHEN a.sequence_id IS NULL THEN p.a2a3 ELSE a.prediction[p.p] END::FLOAT AS "reactivity_2A3_MaP",
       d.sequence_id IS NULL AS "new_DMS_MaP", a.sequence_id IS NULL AS "new_2A3_MaP"
FROM predicted p LEFT JOIN kept d ON d.sequence_id = p.sequence_id AND d.experiment_type = 'DMS_MaP'
LEFT JOIN kept a ON a.sequence_id = p.sequence_id AND a.experiment_type = '2A3_MaP'"""
