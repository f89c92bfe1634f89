"""Reference SQL (DuckDB dialect) for the array jobs in :mod:`tessera.plans.arrays`.

Solving systems has no SQL statement; it is checked by multiplying back.
"""

_MATRIX = """CASE WHEN len(embedding) = 64 THEN
  list_transform(range(0, 8), lambda i: list_transform(range(0, 8), lambda j: embedding[i * 8 + j + 1]::DOUBLE)) END"""

RESHAPE_EMBEDDINGS_SQL = f"""
SELECT vec_id, CAST(len(embedding) AS INTEGER) AS size, {_MATRIX} AS matrix FROM embeddings"""

ARRAY_SLICES_SQL = f"""
WITH m AS (SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE) AS e, {_MATRIX} AS mx FROM embeddings)
SELECT vec_id, e[1] AS first, e[-1] AS last, e[11:20] AS middle,
  list_filter(e, lambda x, i: (i - 1) % 3 = 0) AS every_third,
  CASE WHEN mx IS NOT NULL THEN
    list_transform([mx[1], mx[3], mx[5], mx[7]], lambda r: [r[1], r[3], r[5], r[7]]) END AS corners
FROM m"""

ARRAY_SINE_SQL = """
SELECT vec_id, list_transform(embedding, lambda x: sin(x::DOUBLE)) AS sines FROM embeddings"""

ARRAY_STATS_SQL = """
WITH m AS (SELECT vec_id, list_transform(embedding, lambda x: x::DOUBLE) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0
             AND len(list_filter(embedding, lambda x: x IS NULL)) = 0)
SELECT vec_id, list_sum(e) AS total, list_product(e) AS product, list_avg(e) AS mean,
  list_stddev_pop(e) AS std_pop, list_var_pop(e) AS var_pop, list_min(e) AS min, list_max(e) AS max,
  CAST(list_position(e, list_min(e)) - 1 AS INTEGER) AS argmin,
  CAST(list_position(e, list_max(e)) - 1 AS INTEGER) AS argmax
FROM m"""

MATRIX_VECTOR_PRODUCT_SQL = """
SELECT vec_id, list_transform(range(0, 8), lambda i: list_sum(list_transform(range(0, 8),
         lambda j: embedding[i * 8 + j + 1]::DOUBLE * embedding[j + 1]::DOUBLE))) AS product
FROM embeddings WHERE len(embedding) = 64"""

IMAGE_TRANSFORM_SQL = """
WITH p AS (
  SELECT vec_id, list_transform(range(0, 8), lambda i: list_transform(range(0, 8),
    lambda j: CAST(least(greatest(round((embedding[i * 8 + j + 1]::DOUBLE + 1) * 127.5), 0), 255) AS INTEGER))) AS pixels
  FROM embeddings WHERE len(embedding) = 64)
SELECT vec_id, pixels, list_reverse(pixels) AS flipped,
  list_transform(pixels, lambda r: list_reverse(r)) AS mirrored,
  list_transform(pixels[3:6], lambda r: r[3:6]) AS cropped,
  list_transform([pixels[1], pixels[3], pixels[5], pixels[7]], lambda r: [r[1], r[3], r[5], r[7]]) AS half
FROM p"""
