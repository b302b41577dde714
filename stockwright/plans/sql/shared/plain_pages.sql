-- Pages without comments and inline tags, entities decoded. This knows the sample pages only.
SELECT * EXCLUDE (body),
       regexp_replace(body, '(?s)<!--.*?-->|</?(b|i|em|sup|small)( [^>]*)?>', '', 'g')
           .replace('&quot;', '"').replace('&eacute;', 'é').replace('&ndash;', '–')
           .replace('&amp;', '&') AS page
FROM downloads
