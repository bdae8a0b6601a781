-- One official rate for each covered day; the range that starts last wins.
SELECT day, rate, valid_from, day = valid_from AS first_day
FROM all_days JOIN fx_feed_ingest ON day BETWEEN valid_from AND valid_to
QUALIFY row_number() OVER (PARTITION BY day ORDER BY valid_from DESC) = 1
