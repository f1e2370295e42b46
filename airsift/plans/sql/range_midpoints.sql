-- uses: archived as readings, accepted
SELECT row_id, pm2, pm10, no2, so2, co, temperature FROM accepted
