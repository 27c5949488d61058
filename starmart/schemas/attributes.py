"""The 39 business attributes. The export holds all of them as loosely written text."""

from __future__ import annotations

from enum import Enum
from typing import NamedTuple

from pyspark.sql.types import ArrayType

from starmart.schemas.table import BOOLEAN, INT, STRING


class AttributeKind(Enum):
    """How an attribute is written. The value is its type once cleaned."""

    FLAG = BOOLEAN
    CHOICE = STRING
    PRICE = INT
    DICTIONARY = ArrayType(STRING)


class Attribute(NamedTuple):
    """An attribute's field in the export, its warehouse column, and any choice that means "not offered"."""

    field: str
    column: str
    kind: AttributeKind
    not_offered: str | None = None


# The attribute names of the export, in the order of its schema.
ATTRIBUTES = (
    Attribute("AcceptsInsurance", "accepts_insurance", AttributeKind.FLAG),
    Attribute("AgesAllowed", "ages_allowed", AttributeKind.CHOICE),
    Attribute("Alcohol", "alcohol", AttributeKind.CHOICE, not_offered="none"),
    Attribute("Ambience", "ambience", AttributeKind.DICTIONARY),
    Attribute("BYOB", "byob", AttributeKind.FLAG),
    Attribute("BYOBCorkage", "byob_corkage", AttributeKind.CHOICE),
    Attribute("BestNights", "best_nights", AttributeKind.DICTIONARY),
    Attribute("BikeParking", "bike_parking", AttributeKind.FLAG),
    Attribute("BusinessAcceptsBitcoin", "business_accepts_bitcoin", AttributeKind.FLAG),
    Attribute(
        "BusinessAcceptsCreditCards",
        "business_accepts_credit_cards",
        AttributeKind.FLAG,
    ),
    Attribute("BusinessParking", "business_parking", AttributeKind.DICTIONARY),
    Attribute("ByAppointmentOnly", "by_appointment_only", AttributeKind.FLAG),
    Attribute("Caters", "caters", AttributeKind.FLAG),
    Attribute("CoatCheck", "coat_check", AttributeKind.FLAG),
    Attribute("Corkage", "corkage", AttributeKind.FLAG),
    Attribute("DietaryRestrictions", "dietary_restrictions", AttributeKind.DICTIONARY),
    Attribute("DogsAllowed", "dogs_allowed", AttributeKind.FLAG),
    Attribute("DriveThru", "drive_thru", AttributeKind.FLAG),
    Attribute("GoodForDancing", "good_for_dancing", AttributeKind.FLAG),
    Attribute("GoodForKids", "good_for_kids", AttributeKind.FLAG),
    Attribute("GoodForMeal", "good_for_meal", AttributeKind.DICTIONARY),
    Attribute("HairSpecializesIn", "hair_specializes_in", AttributeKind.DICTIONARY),
    Attribute("HappyHour", "happy_hour", AttributeKind.FLAG),
    Attribute("HasTV", "has_tv", AttributeKind.FLAG),
    Attribute("Music", "music", AttributeKind.DICTIONARY),
    Attribute("NoiseLevel", "noise_level", AttributeKind.CHOICE),
    Attribute("Open24Hours", "open_24_hours", AttributeKind.FLAG),
    Attribute("OutdoorSeating", "outdoor_seating", AttributeKind.FLAG),
    Attribute("RestaurantsAttire", "restaurants_attire", AttributeKind.CHOICE),
    Attribute(
        "RestaurantsCounterService", "restaurants_counter_service", AttributeKind.FLAG
    ),
    Attribute("RestaurantsDelivery", "restaurants_delivery", AttributeKind.FLAG),
    Attribute(
        "RestaurantsGoodForGroups", "restaurants_good_for_groups", AttributeKind.FLAG
    ),
    Attribute(
        "RestaurantsPriceRange2", "restaurants_price_range2", AttributeKind.PRICE
    ),
    Attribute(
        "RestaurantsReservations", "restaurants_reservations", AttributeKind.FLAG
    ),
    Attribute(
        "RestaurantsTableService", "restaurants_table_service", AttributeKind.FLAG
    ),
    Attribute("RestaurantsTakeOut", "restaurants_take_out", AttributeKind.FLAG),
    Attribute("Smoking", "smoking", AttributeKind.CHOICE),
    Attribute("WheelchairAccessible", "wheelchair_accessible", AttributeKind.FLAG),
    Attribute("WiFi", "wifi", AttributeKind.CHOICE, not_offered="no"),
)
