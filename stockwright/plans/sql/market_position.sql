-- uses: market
SELECT * FROM market
