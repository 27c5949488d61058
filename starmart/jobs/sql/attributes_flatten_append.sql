SELECT origin, business_id,
       attributes.AcceptsInsurance AS accepts_insurance,
       attributes.AgesAllowed AS ages_allowed,
       attributes.Alcohol AS alcohol,
       attributes.Ambience AS ambience,
       attributes.BYOB AS byob,
       attributes.BYOBCorkage AS byob_corkage,
       attributes.BestNights AS best_nights,
       attributes.BikeParking AS bike_parking,
       attributes.BusinessAcceptsBitcoin AS business_accepts_bitcoin,
       attributes.BusinessAcceptsCreditCards AS business_accepts_credit_cards,
       attributes.BusinessParking AS business_parking,
       attributes.ByAppointmentOnly AS by_appointment_only,
       attributes.Caters AS caters,
       attributes.CoatCheck AS coat_check,
       attributes.Corkage AS corkage,
       attributes.DietaryRestrictions AS dietary_restrictions,
       attributes.DogsAllowed AS dogs_allowed,
       attributes.DriveThru AS drive_thru,
       attributes.GoodForDancing AS good_for_dancing,
       attributes.GoodForKids AS good_for_kids,
       attributes.GoodForMeal AS good_for_meal,
       attributes.HairSpecializesIn AS hair_specializes_in,
       attributes.HappyHour AS happy_hour,
       attributes.HasTV AS has_tv,
       attributes.Music AS music,
       attributes.NoiseLevel AS noise_level,
       attributes.Open24Hours AS open_24_hours,
       attributes.OutdoorSeating AS outdoor_seating,
       attributes.RestaurantsAttire AS restaurants_attire,
       attributes.RestaurantsCounterService AS restaurants_counter_service,
       attributes.RestaurantsDelivery AS restaurants_delivery,
       attributes.RestaurantsGoodForGroups AS restaurants_good_for_groups,
       attributes.RestaurantsPriceRange2 AS restaurants_price_range2,
       attributes.RestaurantsReservations AS restaurants_reservations,
       attributes.RestaurantsTableService AS restaurants_table_service,
       attributes.RestaurantsTakeOut AS restaurants_take_out,
       attributes.Smoking AS smoking,
       attributes.WheelchairAccessible AS wheelchair_accessible,
       attributes.WiFi AS wifi
FROM (
    SELECT 'export' AS origin, business_id, attributes FROM raw_business
    UNION ALL
    SELECT 'update', business_id, attributes FROM business_updates
)
