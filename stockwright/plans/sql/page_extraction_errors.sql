-- uses: rival_pages
SELECT download_id, kind, url, problem FROM rival_pages WHERE problem IS NOT NULL
