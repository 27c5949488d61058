SELECT user_id, member_since, strftime(member_since, '%Y%m%d')::BIGINT AS date_key,
       year(member_since)::INTEGER AS year, month(member_since)::INTEGER AS month,
       day(member_since)::INTEGER AS day, week(member_since)::INTEGER AS week,
       isoyear(member_since)::INTEGER AS week_year
FROM dated_users
