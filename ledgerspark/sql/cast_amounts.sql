-- needs: drop_marker_row
SELECT path, cik, accession, form, statement, report_year, row_idx, account, occurrence, fiscal_year,
       CASE WHEN regexp_full_match(regexp_replace(amount_text, '^\s+|\s+$', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
                 AND NOT isinf(TRY_CAST(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(amount_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount
FROM drop_marker_row
