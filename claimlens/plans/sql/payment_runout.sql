-- uses: runout
SELECT * FROM runout
