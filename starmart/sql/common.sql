-- Every item of every friend list.
friend_items AS (
    SELECT user_id, trim(item, ' ') AS friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS item FROM raw_user)
    WHERE trim(item, ' ') NOT IN ('', 'None')
)

-- Every item of every elite list, read as a year.
elite_items AS (
    SELECT user_id, TRY_CAST(regexp_extract(trim(item, ' '), '^[+-]?\d+$') AS INTEGER) AS year
    FROM (SELECT user_id, unnest(string_split(elite, ',')) AS item FROM raw_user)
    WHERE trim(item, ' ') NOT IN ('', 'None')
)

-- Every item of every category list.
category_items AS (
    SELECT business_id, trim(item, ' ') AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS item FROM raw_business)
    WHERE trim(item, ' ') NOT IN ('', 'None')
)

-- Every item of every visit list, with its day and its time.
visit_items AS (
    SELECT business_id,
           TRY_CAST(regexp_extract(trim(item, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS date,
           try_strptime(
               regexp_extract(trim(item, ' '), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
           ) AS visited_at
    FROM (SELECT business_id, unnest(string_split(date, ',')) AS item FROM raw_checkin)
    WHERE trim(item, ' ') NOT IN ('', 'None')
)

-- Users with their day of joining.
dated_users AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(trim(member_since, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS member_since
    )
    FROM raw_user
)

-- The values of the user dimension.
user_profiles AS (
    SELECT user_id, name AS first_name, member_since AS created_date, average_stars,
           fans AS follower_count, review_count,
           (SELECT count(*) FROM friend_items f WHERE f.user_id = u.user_id) AS friend_count,
           (SELECT count(*) FROM elite_items e WHERE e.user_id = u.user_id) AS elite_year_count,
           compliment_cool + compliment_cute + compliment_funny + compliment_hot + compliment_list
               + compliment_more + compliment_note + compliment_photos + compliment_plain
               + compliment_profile + compliment_writer AS compliment_count,
           cool + funny + useful AS reaction_count
    FROM dated_users u
)

-- Reviews with their day.
dated_reviews AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS date)
    FROM raw_review
)

-- Typed reviews whose business and user exist.
known_reviews AS (
    SELECT * REPLACE (TRY_CAST(regexp_extract(trim(useful, ' '), '^[+-]?\d+$') AS BIGINT) AS useful)
    FROM dated_reviews SEMI JOIN raw_business USING (business_id) SEMI JOIN raw_user USING (user_id)
)

-- Tips with their day and their count typed.
typed_tips AS (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS date,
        TRY_CAST(regexp_extract(trim(compliment_count, ' '), '^[+-]?\d+$') AS BIGINT) AS compliment_count
    )
    FROM raw_tip
)

-- Tips whose business and user exist.
known_tips AS (
    SELECT * FROM typed_tips SEMI JOIN raw_business USING (business_id) SEMI JOIN raw_user USING (user_id)
)

-- The latest update of each review.
latest_reviews AS (
    SELECT * FROM review_updates
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivered_at DESC, update_id DESC) = 1
)

-- Each review's latest update, or else its exported record.
current_reviews AS (
    SELECT * FROM latest_reviews
    UNION ALL BY NAME
    SELECT * FROM raw_review ANTI JOIN review_updates USING (review_id)
)

-- The latest update of each user.
latest_users AS (
    SELECT * FROM user_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY delivered_at DESC, update_id DESC) = 1
)

-- Who lists whom, among different existing users.
friend_arcs AS (
    SELECT DISTINCT user_id, friend_id
    FROM friend_items
    WHERE user_id <> friend_id AND friend_id IN (SELECT user_id FROM raw_user)
)

-- Linked users, in both directions.
friend_links AS (
    SELECT user_id, friend_id FROM friend_arcs UNION SELECT friend_id, user_id FROM friend_arcs
)

-- Every attribute of every business as written, nulls included, with its kind.
attribute_texts AS (
    SELECT business_id, attribute, written,
           CASE
               WHEN attribute IN ('AgesAllowed', 'Alcohol', 'BYOBCorkage', 'NoiseLevel', 'RestaurantsAttire',
                                  'Smoking', 'WiFi') THEN 'choice'
               WHEN attribute IN ('Ambience', 'BestNights', 'BusinessParking', 'DietaryRestrictions',
                                  'GoodForMeal', 'HairSpecializesIn', 'Music') THEN 'dictionary'
               WHEN attribute = 'RestaurantsPriceRange2' THEN 'price'
               ELSE 'flag'
           END AS kind
    FROM (SELECT business_id, unnest(attributes) FROM raw_business)
    UNPIVOT INCLUDE NULLS (written FOR attribute IN (COLUMNS(* EXCLUDE business_id)))
)

-- The single-valued attributes, cleaned but still as text.
attribute_values AS (
    SELECT *,
           CASE
               WHEN kind = 'flag' AND written IN ('True', 'False') THEN written
               WHEN kind = 'price' AND written IN ('1', '2', '3', '4') THEN written
               WHEN kind = 'choice' AND written <> 'None' THEN nullif(
                   regexp_replace(written, '(?s)^u?''(.*)''$', '\1'),
                   CASE attribute WHEN 'Alcohol' THEN 'none' WHEN 'WiFi' THEN 'no' END
               )
           END AS value
    FROM attribute_texts
    WHERE kind <> 'dictionary'
)

-- The dictionary attributes whose whole text is a dictionary.
whole_dictionaries AS (
    SELECT business_id, attribute, written
    FROM attribute_texts
    WHERE kind = 'dictionary' AND regexp_full_match(
        written,
        '\s*\{\s*(u?''[^'']*''\s*:\s*(True|False|None)\s*(,\s*u?''[^'']*''\s*:\s*(True|False|None)\s*)*)?\}\s*'
    )
)

-- The last value of each key of each dictionary.
dictionary_entries AS (
    SELECT business_id, attribute, flag, TRY_CAST(max_by(word, position) AS BOOLEAN) AS flag_value
    FROM (
        SELECT business_id, attribute,
               unnest(regexp_extract_all(written, '''([^'']*)''\s*:\s*(\w+)', 1)) AS flag,
               unnest(regexp_extract_all(written, '''([^'']*)''\s*:\s*(\w+)', 2)) AS word,
               generate_subscripts(regexp_extract_all(written, '''([^'']*)''\s*:\s*(\w+)'), 1) AS position
        FROM whole_dictionaries
    )
    GROUP BY ALL
)

-- Opening hours in minutes, per business and weekday.
opening_hours AS (
    WITH days AS (
        SELECT business_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS weekday,
               unnest([hours.Monday, hours.Tuesday, hours.Wednesday, hours.Thursday, hours.Friday,
                       hours.Saturday, hours.Sunday]) AS text
        FROM raw_business
    ),
    parsed AS (
        SELECT business_id, weekday,
               TRY_CAST(regexp_split_to_array(text, '[:-]') AS INTEGER[]) AS n,
               regexp_full_match(text, '\d\d?:\d\d?-\d\d?:\d\d?')
                   AND n[1] < 24 AND n[2] < 60 AND n[3] < 24 AND n[4] < 60 AS is_valid
        FROM days
        WHERE text IS NOT NULL
    )
    SELECT business_id, weekday,
           CASE WHEN is_valid THEN n[1] * 60 + n[2] END AS opens_minute,
           CASE WHEN is_valid THEN n[3] * 60 + n[4] END AS closes_minute,
           closes_minute - opens_minute + CASE WHEN closes_minute <= opens_minute THEN 1440 ELSE 0 END AS open_minutes
    FROM parsed
)

-- Every JSON line with its object, null unless it is exactly one.
line_objects AS (
    SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS object
    FROM json_lines
)

-- Every JSON line with the reason for which it is accepted or rejected.
line_outcomes AS (
    SELECT *,
           CASE
               WHEN source NOT IN ('business', 'user', 'review', 'checkin') THEN 'unknown_source'
               WHEN trim(line, ' ') = '' THEN 'blank'
               WHEN object IS NULL THEN 'malformed'
               WHEN line_id IN (
                   SELECT line_id
                   FROM line_objects, json_each(object) AS field
                   WHERE field.type <> 'NULL' AND CASE
                       WHEN regexp_full_match(source || '.' || field.key, 'business.(attributes|hours)')
                           THEN field.type <> 'OBJECT'
                       WHEN regexp_full_match(
                           source || '.' || field.key,
                           'business.(latitude|longitude|stars)|user.average_stars|review.stars'
                       ) THEN field.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       WHEN regexp_full_match(
                           source || '.' || field.key,
                           'business.(review_count|is_open)|review.(funny|cool)'
                           || '|user.(review_count|fans|useful|funny|cool)'
                           || '|user.compliment_(cool|cute|funny|hot|list|more|note|photos|plain|profile|writer)'
                       ) THEN field.type NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(field.value AS BIGINT) IS NULL
                   END
               ) THEN 'bad_type'
               WHEN (object ->> (replace(source, 'checkin', 'business') || '_id')) IS NULL THEN 'no_id'
               ELSE 'accepted'
           END AS outcome
    FROM line_objects
)

-- Every item of the accepted check-in lines.
delivered_visits AS (
    SELECT business_id, trim(item, ' ') AS time_text
    FROM (
        SELECT object ->> 'business_id' AS business_id, unnest(string_split(object ->> 'date', ',')) AS item
        FROM line_outcomes
        WHERE source = 'checkin' AND outcome = 'accepted'
    )
    WHERE trim(item, ' ') NOT IN ('', 'None')
)

-- The 39 attributes of each business, cleaned and typed.
typed_attributes AS (
    WITH cleaned AS (
        SELECT business_id, attribute, value FROM attribute_values
        UNION ALL BY NAME
        SELECT business_id, attribute, coalesce(list(flag ORDER BY flag) FILTER (flag_value), []) AS keys
        FROM whole_dictionaries LEFT JOIN dictionary_entries USING (business_id, attribute)
        GROUP BY ALL
    )
    SELECT business_id,
           any_value(value) FILTER (attribute = 'AcceptsInsurance')::BOOLEAN AS accepts_insurance,
           any_value(value) FILTER (attribute = 'AgesAllowed') AS ages_allowed,
           any_value(value) FILTER (attribute = 'Alcohol') AS alcohol,
           any_value(keys) FILTER (attribute = 'Ambience') AS ambience,
           any_value(value) FILTER (attribute = 'BYOB')::BOOLEAN AS byob,
           any_value(value) FILTER (attribute = 'BYOBCorkage') AS byob_corkage,
           any_value(keys) FILTER (attribute = 'BestNights') AS best_nights,
           any_value(value) FILTER (attribute = 'BikeParking')::BOOLEAN AS bike_parking,
           any_value(value) FILTER (attribute = 'BusinessAcceptsBitcoin')::BOOLEAN AS business_accepts_bitcoin,
           any_value(value) FILTER (attribute = 'BusinessAcceptsCreditCards')::BOOLEAN AS business_accepts_credit_cards,
           any_value(keys) FILTER (attribute = 'BusinessParking') AS business_parking,
           any_value(value) FILTER (attribute = 'ByAppointmentOnly')::BOOLEAN AS by_appointment_only,
           any_value(value) FILTER (attribute = 'Caters')::BOOLEAN AS caters,
           any_value(value) FILTER (attribute = 'CoatCheck')::BOOLEAN AS coat_check,
           any_value(value) FILTER (attribute = 'Corkage')::BOOLEAN AS corkage,
           any_value(keys) FILTER (attribute = 'DietaryRestrictions') AS dietary_restrictions,
           any_value(value) FILTER (attribute = 'DogsAllowed')::BOOLEAN AS dogs_allowed,
           any_value(value) FILTER (attribute = 'DriveThru')::BOOLEAN AS drive_thru,
           any_value(value) FILTER (attribute = 'GoodForDancing')::BOOLEAN AS good_for_dancing,
           any_value(value) FILTER (attribute = 'GoodForKids')::BOOLEAN AS good_for_kids,
           any_value(keys) FILTER (attribute = 'GoodForMeal') AS good_for_meal,
           any_value(keys) FILTER (attribute = 'HairSpecializesIn') AS hair_specializes_in,
           any_value(value) FILTER (attribute = 'HappyHour')::BOOLEAN AS happy_hour,
           any_value(value) FILTER (attribute = 'HasTV')::BOOLEAN AS has_tv,
           any_value(keys) FILTER (attribute = 'Music') AS music,
           any_value(value) FILTER (attribute = 'NoiseLevel') AS noise_level,
           any_value(value) FILTER (attribute = 'Open24Hours')::BOOLEAN AS open_24_hours,
           any_value(value) FILTER (attribute = 'OutdoorSeating')::BOOLEAN AS outdoor_seating,
           any_value(value) FILTER (attribute = 'RestaurantsAttire') AS restaurants_attire,
           any_value(value) FILTER (attribute = 'RestaurantsCounterService')::BOOLEAN AS restaurants_counter_service,
           any_value(value) FILTER (attribute = 'RestaurantsDelivery')::BOOLEAN AS restaurants_delivery,
           any_value(value) FILTER (attribute = 'RestaurantsGoodForGroups')::BOOLEAN AS restaurants_good_for_groups,
           any_value(value) FILTER (attribute = 'RestaurantsPriceRange2')::INTEGER AS restaurants_price_range2,
           any_value(value) FILTER (attribute = 'RestaurantsReservations')::BOOLEAN AS restaurants_reservations,
           any_value(value) FILTER (attribute = 'RestaurantsTableService')::BOOLEAN AS restaurants_table_service,
           any_value(value) FILTER (attribute = 'RestaurantsTakeOut')::BOOLEAN AS restaurants_take_out,
           any_value(value) FILTER (attribute = 'Smoking') AS smoking,
           any_value(value) FILTER (attribute = 'WheelchairAccessible')::BOOLEAN AS wheelchair_accessible,
           any_value(value) FILTER (attribute = 'WiFi') AS wifi
    FROM cleaned
    GROUP BY business_id
)

-- Every row of the five constrained tables, with the reason for which it is refused, if any.
judged_rows AS (
    WITH locations AS (
        SELECT *,
               CASE
                   WHEN address IS NULL OR postal_code IS NULL OR city IS NULL OR state IS NULL THEN 'missing'
                   WHEN length(address) > 200 OR length(postal_code) > 20 OR length(city) > 50
                       OR length(state) > 70 THEN 'too_long'
               END AS location_reason
        FROM raw_business
    ),
    businesses AS (
        SELECT business_id,
               CASE
                   WHEN stars IS NULL THEN 'missing'
                   WHEN length(categories) > 128 THEN 'too_long'
                   WHEN location_reason IS NOT NULL THEN 'parent_refused'
               END AS business_reason
        FROM locations
    ),
    users AS (
        SELECT user_id,
               CASE
                   WHEN first_name IS NULL OR created_date IS NULL OR average_stars IS NULL
                       OR follower_count IS NULL OR compliment_count IS NULL OR reaction_count IS NULL THEN 'missing'
                   WHEN length(first_name) > 70 THEN 'too_long'
               END AS user_reason
        FROM user_profiles
    ),
    judged (table_name, source_id, date, reason) AS (
        SELECT 'dim_location', business_id, NULL::DATE, location_reason FROM locations
        UNION ALL
        SELECT 'dim_business', business_id, NULL, business_reason FROM businesses
        UNION ALL
        SELECT 'dim_user', user_id, NULL, user_reason FROM users
        UNION ALL
        SELECT 'fact_review', review_id, NULL,
               CASE
                   WHEN stars IS NULL OR date IS NULL THEN 'missing'
                   WHEN business_reason IS NOT NULL OR user_reason IS NOT NULL THEN 'parent_refused'
               END
        FROM known_reviews JOIN businesses USING (business_id) JOIN users USING (user_id)
        UNION ALL
        SELECT DISTINCT 'fact_checkin', b.business_id, date,
               CASE
                   WHEN b.business_id IS NULL OR date IS NULL THEN 'missing'
                   WHEN business_reason IS NOT NULL THEN 'parent_refused'
               END
        FROM visit_items v LEFT JOIN businesses b ON b.business_id = v.business_id
    )
    SELECT * FROM judged
)

-- Businesses at one address whose names are at most two edits apart.
duplicate_pairs AS (
    WITH listings AS (
        SELECT business_id,
               nullif(lower(regexp_replace(trim(COLUMNS('^(name|address|city|state)$'), ' '), ' +', ' ', 'g')), '')
                   AS "\1"
        FROM raw_business
    ),
    pairs AS (
        SELECT a.business_id AS business_a, b.business_id AS business_b,
               string_split(a.name, '') AS letters_a, string_split(b.name, '') AS letters_b,
               list_sort(list_distinct(letters_a || letters_b)) AS alphabet
        FROM listings a JOIN listings b USING (address, city, state)
        WHERE a.business_id < b.business_id
    )
    -- DuckDB counts edits in bytes, so each pair is first rewritten in a one-byte alphabet.
    SELECT business_a, business_b,
           levenshtein(
               array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_a], ''),
               array_to_string([chr(list_position(alphabet, x)) FOR x IN letters_b], '')
           )::INTEGER AS name_distance
    FROM pairs
    WHERE name_distance <= 2
)
