-- uses: prorated_days
FROM prorated_days
