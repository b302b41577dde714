-- The cell texts of each row in a page's first table. This knows the sample pages' markup only.
SELECT * EXCLUDE (markup),
       [trim(regexp_replace(cell, '<[^>]*>', '', 'g')
                 .replace('&quot;', '"').replace('&eacute;', 'é').replace('&amp;', '&'), E' \t\r\n')
        FOR cell IN regexp_extract_all(markup, '(?s)<t[dh]>(.*?)</t[dh]>', 1)] AS cells
FROM (SELECT * EXCLUDE (found), unnest(found) AS markup,
             generate_subscripts(found, 1)::INT AS row_index
      FROM (SELECT * EXCLUDE (body),
                   regexp_extract_all(regexp_extract(body, '(?s)<table.*?</table>'),
                                      '(?s)<tr>(.*?)</tr>', 1) AS found
            FROM downloads WHERE kind IN ('listing', 'sheet')))
