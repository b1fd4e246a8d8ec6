-- needs: split_months
SELECT location_key, date, split FROM split_months
