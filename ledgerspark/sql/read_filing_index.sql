-- needs:
SELECT cik, accession, company_name, form, filed, source_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY cik, accession
                               ORDER BY fyear, fquarter, source_file, line_no) AS rn
  FROM (
    SELECT TRY_CAST(regexp_extract(l, '^([0-9]+)\|', 1) AS BIGINT) AS cik,
           regexp_extract(l, '/([^|/]+)\.txt$', 1) AS accession,
           split_part(l, '|', 2) AS company_name,
           split_part(l, '|', 3) AS form,
           CAST(TRY_STRPTIME(split_part(l, '|', 4), '%Y-%m-%d') AS DATE) AS filed,
           source_file, line_no,
           coalesce(TRY_CAST(NULLIF(regexp_extract(source_file, 'master([0-9]{4})QTR([1-4])', 1), '') AS INTEGER), 2147483647) AS fyear,
           coalesce(TRY_CAST(NULLIF(regexp_extract(source_file, 'master([0-9]{4})QTR([1-4])', 2), '') AS INTEGER), 9) AS fquarter
    FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS l, source_file, line_no FROM index_lines)
    WHERE regexp_full_match(l, '([0-9]+)\|([^|]*)\|([^|]*)\|([0-9]{4}-[0-9]{2}-[0-9]{2})\|(edgar/data/[0-9]+/([^|/]+)\.txt)')
  )
  WHERE cik IS NOT NULL AND filed IS NOT NULL
)
WHERE rn = 1
