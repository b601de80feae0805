-- uses: star, payer_months
SELECT * FROM payer_months
