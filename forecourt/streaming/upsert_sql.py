"""DuckDB reference query for the final output of the stream in ``upsert``."""

CURRENT_LISTINGS = """
SELECT listing_id, model, year, price, transmission, mileage, fuel_type, engine_size, message_id
FROM (FROM listings UNION ALL BY NAME FROM listing_feed)
QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY sent_at DESC NULLS LAST, message_id DESC NULLS LAST) = 1
"""
