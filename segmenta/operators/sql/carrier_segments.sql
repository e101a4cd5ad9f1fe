-- Carrier of the newest snapshot not after $day translated to its dictionary code.
WITH snap AS (SELECT * FROM prediction_carrier
              WHERE day = (SELECT max(day) FROM prediction_carrier WHERE day <= '$day')),
lookup AS (SELECT DISTINCT old_code, new_code FROM ($dictionary) d
           WHERE exposure = 'yes' AND table_name = 'prediction_carrier')
SELECT DISTINCT snap.scode, lookup.new_code AS segment
FROM snap JOIN lookup ON CAST(snap.pred_carrier AS VARCHAR) = lookup.old_code
