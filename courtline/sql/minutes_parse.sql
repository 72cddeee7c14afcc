-- Minutes text read leniently (plain decimal numbers only) and as clock time M:SS.
SELECT id, source_file, min,
  CASE WHEN regexp_matches(min, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
       THEN CAST(regexp_extract(min, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS minutes_lenient,
  CASE WHEN regexp_matches(min, '^\s*[0-9]+:[0-5][0-9]\s*$')
       THEN CAST(regexp_extract(min, '^\s*([0-9]+):', 1) AS DOUBLE)
            + CAST(regexp_extract(min, ':([0-5][0-9])\s*$', 1) AS DOUBLE) / 60
       WHEN regexp_matches(min, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
       THEN CAST(regexp_extract(min, '^\s*(\S+)\s*$', 1) AS DOUBLE) END AS minutes_clock
FROM box_scores
