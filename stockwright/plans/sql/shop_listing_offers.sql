-- uses: listed_offers
SELECT * FROM listed_offers
