-- Each record of the stored CSV files as a list of fields, beside its file's header.
SELECT * EXCLUDE (record),
       [nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
        FOR field IN regexp_extract_all(',' || record, ',("[^"]*"|[^",])*')] AS fields,
       first(fields) OVER (PARTITION BY download_id ORDER BY record_no) AS headers
FROM (SELECT * EXCLUDE (found), unnest(found) AS record,
             generate_subscripts(found, 1)::INT - 1 AS record_no
      FROM (SELECT download_id, kind, url, fetched_at,
                   regexp_extract_all(ltrim(body, chr(65279)), '("[^"]*"|[^"\r\n])+') AS found
            FROM downloads WHERE kind IN ('catalogue', 'template')))
QUALIFY record_no > 0
