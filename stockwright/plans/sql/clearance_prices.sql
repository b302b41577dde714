-- uses: stocked
SELECT code,
       round_even((markup * 0.66 + cost_price * 1.15) * 100, 0) / 100 AS tier1,
       round_even((markup * 0.33 + cost_price * 1.15) * 100, 0) / 100 AS tier2,
       round_even(cost_price * 1.15 * 1.02 * 100, 0) / 100 AS tier3
FROM (SELECT *, retail_price - landed_cost * 1.15 AS markup FROM stocked WHERE is_clearable)
