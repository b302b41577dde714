SELECT download_id, fetched_at, if(is_array, position, 0)::INT AS record_no,
       if(json_type(element, '$.code') = 'VARCHAR', element ->> 'code', NULL) AS code,
       if(json_type(element, '$.branchId') LIKE '%BIGINT',
          element ->> 'branchId', NULL)::BIGINT AS branch_id,
       if(json_type(element, '$.available') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          element ->> 'available', NULL)::DOUBLE AS available,
       CASE WHEN NOT is_array THEN 'bad_page'
            WHEN code IS NULL OR branch_id IS NULL OR available IS NULL THEN 'bad_record'
       END AS problem
FROM (SELECT download_id, fetched_at, is_array, unnest(elements) AS element,
             generate_subscripts(elements, 1) AS position
      FROM (SELECT *, if(json_valid(body), body, '{}')::JSON AS document,
                   json_type(document) = 'ARRAY' AS is_array,
                   json_extract(if(is_array, document, '[null]'), '$[*]') AS elements
            FROM downloads WHERE kind = 'stock'))
