-- uses: repair_price_scale, normalize_floor_rooms, normalize_dates, normalize_energy_class
-- uses: translate_categories
SELECT record_id, url, fetched_at, code, report_code, english.transaction, english.type, location,
    repaired.area, repaired.price, repaired.price_per_sqm, english.stone, english.type_of_type,
    counts.floor, counts.bedrooms, counts.bathrooms, wc, english.heating,
    energy.energy_performance_index, english.orientation, english.view,
    replace(other, chr(10), ', ') AS other, dates.upload_date, dates.available_date, visits,
    english.condition, dates.construction_year, dates.renovation_year, name, description,
    coordinates.lat AS lat, coordinates.lon AS lon, negotiable
FROM raw_listings
JOIN repair_price_scale AS repaired USING (record_id)
JOIN normalize_amounts USING (record_id)
JOIN normalize_floor_rooms AS counts USING (record_id)
JOIN normalize_dates AS dates USING (record_id)
JOIN normalize_energy_class AS energy USING (record_id)
JOIN translate_categories AS english USING (record_id)
