SELECT f.cause, f.n_failures,
       coalesce(c.status, 'a_verifier') AS status,
       coalesce(c.status, 'a_verifier') = 'technique_ponctuelle' AS is_technical,
       coalesce(c.interpretation,
                'Cause absente du referentiel : a examiner par un analyste.') AS interpretation
FROM (SELECT error_description AS cause, count(*) AS n_failures FROM clean
      WHERE error_description IS NOT NULL GROUP BY ALL) f
LEFT JOIN cause_classes c ON c.cause = f.cause
