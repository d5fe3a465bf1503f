"""DuckDB SQL stating what the example, split, batch and statistics jobs
return, built on the per-position preparation SQL."""

from rnaspark.plans.preparation_sql import PREPARED_CTES

_HASH_SPLIT = ("CASE WHEN ('0x' || substr(md5('1357:' || sequence_id), 1, 8))::BIGINT % 100 < 80 "
               "THEN 'train' ELSE 'val' END")

SPLIT_ASSIGNMENT_SQL = f"""
SELECT sequence_id,
       (('0x' || substr(md5('1357:' || sequence_id), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       {_HASH_SPLIT} AS split
FROM (SELECT DISTINCT sequence_id FROM profiles)"""

LENGTH_HISTOGRAM_SQL = PREPARED_CTES + """
SELECT experiment_type, length, count(*)::BIGINT AS examples FROM examples GROUP BY ALL"""

MAX_LENGTH_SQL = PREPARED_CTES + """
SELECT max(length)::INTEGER AS max_length,
       max(length) FILTER (WHERE experiment_type = '2A3_MaP')::INTEGER AS longest_2A3,
       max(length) FILTER (WHERE experiment_type = 'DMS_MaP')::INTEGER AS longest_DMS
FROM examples"""

COMPARE_LENGTHS_SQL = PREPARED_CTES + """
SELECT length,
       count(*) FILTER (WHERE experiment_type = '2A3_MaP')::BIGINT AS count_2A3,
       count(*) FILTER (WHERE experiment_type = 'DMS_MaP')::BIGINT AS count_DMS
FROM examples GROUP BY length"""

COUNT_EXAMPLES_SQL = PREPARED_CTES + """
SELECT experiment_type, split, count(*)::BIGINT AS examples, sum(length)::BIGINT AS tokens,
       sum(len(list_filter(reactivity, lambda x: x IS NOT NULL)))::BIGINT AS measured,
       count(*) FILTER (WHERE length > 15)::BIGINT AS usable
FROM examples GROUP BY experiment_type, split"""

_QUARTILE_CTES = PREPARED_CTES + """,
vals AS (SELECT experiment_type, reactivity AS v FROM residues WHERE reactivity IS NOT NULL),
ordered AS (SELECT experiment_type, v,
                   row_number() OVER (PARTITION BY experiment_type ORDER BY v) AS rk,
                   count(*) OVER (PARTITION BY experiment_type) AS n
            FROM vals),
quartiles AS (
  SELECT experiment_type, any_value(n)::BIGINT AS n,
         min(v) FILTER (WHERE rk >= (n + 3) // 4)::FLOAT AS q1,
         min(v) FILTER (WHERE rk >= (n + 1) // 2)::FLOAT AS median,
         min(v) FILTER (WHERE rk >= (3 * n + 3) // 4)::FLOAT AS q3
  FROM ordered GROUP BY experiment_type
)"""

REACTIVITY_QUARTILES_SQL = _QUARTILE_CTES + """
SELECT experiment_type, n, q1, median, q3 FROM quartiles"""

OUTLIER_FENCE_SQL = _QUARTILE_CTES + """
SELECT q.experiment_type, q.q1, q.q3,
       (q.q3::DOUBLE + 1.5 * (q.q3::DOUBLE - q.q1::DOUBLE)) AS fence,
       count(*) FILTER (WHERE v.v::DOUBLE > q.q3::DOUBLE + 1.5 * (q.q3::DOUBLE - q.q1::DOUBLE))::BIGINT AS above
FROM quartiles q JOIN vals v USING (experiment_type)
GROUP BY q.experiment_type, q.q1, q.q3"""

REACTIVITY_BY_CONTEXT_SQL = PREPARED_CTES + """
SELECT experiment_type, nucleotide, pairing, count(*)::BIGINT AS residues,
       count(reactivity)::BIGINT AS measured, avg(reactivity::DOUBLE) AS mean_reactivity,
       max(reactivity)::FLOAT AS max_reactivity
FROM residues GROUP BY ALL"""

POSITION_PROFILE_SQL = PREPARED_CTES + """
SELECT a.experiment_type, c.p::INTEGER AS position, count(*)::BIGINT AS profiles,
       count(c.val)::BIGINT AS measured,
       avg(CASE WHEN c.val < 0 THEN 0 ELSE c.val END::DOUBLE) AS mean_reactivity
FROM kept k JOIN acc a ON a.rid = k.rid JOIN cells c ON c.rid = k.rid
GROUP BY a.experiment_type, c.p"""

PREVIEW_EXAMPLES_SQL = PREPARED_CTES + """
SELECT sequence_id, experiment_type, length, split, reactivity FROM examples
ORDER BY length, sequence_id, experiment_type LIMIT 20"""

ROWS_AT_SQL = PREPARED_CTES + """,
numbered AS (SELECT *, (row_number() OVER (ORDER BY length, sequence_id, experiment_type) - 1)::BIGINT AS idx
             FROM examples)
SELECT idx, sequence_id, experiment_type, length, tokens FROM numbered WHERE idx IN (0, 1, 2, 100)"""

SPLIT_EXACT_SQL = PREPARED_CTES + """,
by_hash AS (SELECT sequence_id,
                   (row_number() OVER (ORDER BY md5('42:' || sequence_id), sequence_id) - 1)::BIGINT AS idx,
                   count(*) OVER () AS n
            FROM examples WHERE experiment_type = '2A3_MaP')
SELECT sequence_id, idx, CASE WHEN idx < n - floor(0.2 * n) THEN 'train' ELSE 'val' END AS split FROM by_hash"""

SHUFFLE_EXAMPLES_SQL = PREPARED_CTES + """,
val AS (SELECT sequence_id FROM examples WHERE experiment_type = '2A3_MaP' AND split = 'val'),
per_epoch AS (SELECT e::INTEGER AS epoch, sequence_id FROM val, range(0, 3) t(e))
SELECT epoch, sequence_id,
       (row_number() OVER (PARTITION BY epoch ORDER BY md5('1357:' || epoch || ':' || sequence_id), sequence_id) - 1)
         ::BIGINT AS idx
FROM per_epoch"""

ASSIGN_BATCHES_SQL = PREPARED_CTES + """,
usable AS (SELECT sequence_id, length FROM examples
           WHERE experiment_type = '2A3_MaP' AND split = 'train' AND length > 15),
numbered AS (SELECT *, (row_number() OVER (ORDER BY length, sequence_id) - 1)::BIGINT AS idx FROM usable),
batched AS (SELECT *, idx // 16 AS batch_id FROM numbered)
SELECT sequence_id, idx, batch_id,
       count(*) OVER (PARTITION BY batch_id)::INTEGER AS batch_rows,
       max(length) OVER (PARTITION BY batch_id)::INTEGER AS batch_max_length
FROM batched"""

LOAD_TRAINING_SET_SQL = PREPARED_CTES + """
SELECT sequence_id, length, (row_number() OVER (ORDER BY length, sequence_id) - 1)::BIGINT AS rank,
       tokens, reactivity
FROM examples WHERE experiment_type = '2A3_MaP' AND split = 'train' AND length > 15"""

ATTENTION_MASK_SQL = PREPARED_CTES + """
SELECT sequence_id, experiment_type, list_transform(range(length), lambda i: 1.0::DOUBLE) AS mask FROM examples"""

EXPERIMENT_AGREEMENT_SQL = PREPARED_CTES + """,
sides AS (SELECT a.sequence_id, a.experiment_type, k.rid FROM kept k JOIN acc a ON a.rid = k.rid),
pairs AS (
  SELECT d.sequence_id,
         CASE WHEN cd.val < 0 THEN 0 ELSE cd.val END::DOUBLE AS x,
         CASE WHEN ca.val < 0 THEN 0 ELSE ca.val END::DOUBLE AS y
  FROM sides d JOIN sides a ON a.sequence_id = d.sequence_id AND a.experiment_type = '2A3_MaP'
  JOIN cells cd ON cd.rid = d.rid
  JOIN cells ca ON ca.rid = a.rid AND ca.p = cd.p
  WHERE d.experiment_type = 'DMS_MaP'
    AND cd.val IS NOT NULL AND ca.val IS NOT NULL AND NOT isnan(cd.val) AND NOT isnan(ca.val)
),
sums AS (SELECT sequence_id, count(*)::DOUBLE AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx,
                sum(y * y) AS syy, sum(x * y) AS sxy FROM pairs GROUP BY sequence_id),
both_sides AS (SELECT d.sequence_id FROM sides d JOIN sides a USING (sequence_id)
               WHERE d.experiment_type = 'DMS_MaP' AND a.experiment_type = '2A3_MaP')
SELECT b.sequence_id, coalesce(s.n, 0)::INTEGER AS measured_both,
       CASE WHEN s.n >= 2 AND (s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy) > 0
            THEN (s.n * s.sxy - s.sx * s.sy) / sqrt((s.n * s.sxx - s.sx * s.sx) * (s.n * s.syy - s.sy * s.sy))
       END AS pearson
FROM both_sides b LEFT JOIN sums s USING (sequence_id)"""

REPLICATE_SPREAD_SQL = """
WITH packed AS (
  SELECT sequence_id, sequence, experiment_type, dataset_name, SN_filter,
         list_value(*COLUMNS('^reactivity_[0-9]+$')) AS vals
  FROM profiles WHERE experiment_type IN ('2A3_MaP', 'DMS_MaP') AND SN_filter = 1
),
rows AS (SELECT DISTINCT sequence_id, sequence, experiment_type, dataset_name, SN_filter,
                list_transform(range(1, length(sequence) + 1), lambda p: vals[p]) AS r FROM packed),
vals AS (SELECT sequence_id, experiment_type, p, r[p] AS v FROM rows, range(1, length(sequence) + 1) t(p))
SELECT sequence_id, experiment_type, p::INTEGER AS position, count(*)::BIGINT AS replicates,
       avg(v::DOUBLE) AS mean_reactivity, stddev_samp(v::DOUBLE) AS std_reactivity
FROM vals WHERE v IS NOT NULL AND NOT isnan(v)
GROUP BY sequence_id, experiment_type, p HAVING count(*) >= 2"""

TWO_CHANNEL_BATCHES_SQL = PREPARED_CTES + """,
places AS (
  SELECT j.sequence_id, j.sequence, c.p, substr(j.sequence, c.p, 1) AS base,
         max(CASE WHEN j.experiment_type = 'DMS_MaP' THEN CASE WHEN c.val < 0 THEN 0 ELSE c.val END END)::FLOAT AS dms,
         max(CASE WHEN j.experiment_type = '2A3_MaP' THEN CASE WHEN c.val < 0 THEN 0 ELSE c.val END END)::FLOAT AS a2a3
  FROM joined j JOIN cells c ON c.rid = j.rid WHERE c.p >= 27 GROUP BY ALL
),
pairs AS (
  SELECT sequence_id, sequence, count(*)::INTEGER AS length,
         CASE WHEN ('0x' || substr(md5('1357:' || sequence_id), 1, 8))::BIGINT % 100 < 80 THEN 'train' ELSE 'val' END AS split,
         list([(base IN ('A', 'G', 'P'))::INTEGER::FLOAT, (base IN ('C', 'U', 'Y'))::INTEGER::FLOAT] ORDER BY p) AS features,
         list([dms, a2a3] ORDER BY p) AS target
  FROM places GROUP BY sequence_id, sequence HAVING count(*) > 15
),
numbered AS (SELECT *, (row_number() OVER (PARTITION BY split ORDER BY length, sequence_id, sequence) - 1) // 16 AS batch_id FROM pairs),
filler AS (SELECT *, list_transform(range(max(length) OVER (PARTITION BY split, batch_id) - length), lambda i: [-5, -5]::FLOAT[]) AS pad
           FROM numbered),
padded AS (SELECT split, batch_id::BIGINT AS batch_id, sequence_id, sequence, length, features || pad AS features, target || pad AS target
           FROM filler)
SELECT *, list_transform(features, lambda x: coalesce(x[1] >= -1 AND x[2] >= -1 AND NOT isnan(x[1]) AND NOT isnan(x[2]), false)) AS src_mask,
       list_transform(target, lambda x: coalesce(x[1] >= -1 AND x[2] >= -1 AND NOT isnan(x[1]) AND NOT isnan(x[2]), false)) AS tgt_mask
FROM padded"""
