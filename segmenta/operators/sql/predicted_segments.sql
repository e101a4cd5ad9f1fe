-- Predicted target codes of the newest snapshot not after $day.
SELECT DISTINCT scode, CAST(code AS VARCHAR) AS segment
FROM (SELECT scode, unnest(target_segments) AS code FROM predict_segments
      WHERE day = (SELECT max(day) FROM predict_segments WHERE day <= '$day')) p
WHERE code IS NOT NULL
