-- uses: kept_codes
SELECT * FROM kept_codes
