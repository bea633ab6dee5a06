-- needs: cast_amounts
SELECT * FROM cast_amounts WHERE form IS NOT NULL AND report_year IS NOT NULL
