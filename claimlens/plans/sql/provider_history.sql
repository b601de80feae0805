-- uses: star, history_spans
SELECT * FROM provider_spans
