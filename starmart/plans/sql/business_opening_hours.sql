SELECT business_id, weekday, opens_minute, closes_minute, open_minutes FROM opening_hours
