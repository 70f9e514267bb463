"""Business classifications of the marketplace, as Column expressions.

Rules apply in the order written and the first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .flags import bucketize, first_match, map_values

# The 27 Brazilian state codes.
BRAZIL_STATES = ["AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
                 "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"]

# State code to macro-region.
REGIONS = [
    (["AC", "AM", "AP", "PA", "RO", "RR", "TO"], "North"),
    (["AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"], "Northeast"),
    (["DF", "GO", "MT", "MS"], "Central-West"),
    (["ES", "MG", "RJ", "SP"], "Southeast"),
    (["PR", "RS", "SC"], "South"),
]

# Market tiers of customers and of sellers by state.
CUSTOMER_MARKET_TIERS = [(["SP", "RJ"], "Major Metropolitan"), (["MG", "PR", "SC", "RS"], "Secondary Markets")]
SELLER_MARKET_TIERS = [(["SP", "RJ"], "Tier 1 Market"), (["MG", "PR", "SC", "RS", "BA"], "Tier 2 Market")]

# Delivery zones and seller logistics zones by state.
DELIVERY_ZONES = [(["SP", "RJ"], "Express Delivery Zone"), (["MG", "PR", "SC", "RS"], "Fast Delivery Zone")]
LOGISTICS_ZONES = [
    (["SP"], "São Paulo Hub"),
    (["RJ"], "Rio de Janeiro Hub"),
    (["MG", "ES"], "Southeast Extension"),
    (["PR", "SC", "RS"], "South Region"),
    (["BA", "PE", "CE"], "Northeast Hub"),
]

# Metropolitan boxes: (label, (lat low, lat high), (lng low, lng high)).
METRO_BOXES = [
    ("São Paulo Metropolitan", (-23.5, -22.5), (-47.5, -46.0)),
    ("Rio de Janeiro Metropolitan", (-23.0, -22.7), (-43.8, -43.1)),
    ("Belo Horizonte Metropolitan", (-20.0, -19.7), (-44.2, -43.7)),
]

# Coordinate provenance: source, confidence, accuracy description, quality label.
COORDINATE_CONFIDENCE = [
    ("existing_consolidated", "high", "Exact Location", "Exact Coordinates"),
    ("estimated_from_city_average", "medium", "City Center Estimate", "City Estimated"),
    ("estimated_from_state_average", "low", "State Center Estimate", "State Estimated"),
]
NO_COORDINATES = ("no_estimate_available", "none", "No Coordinates", "Unknown Quality")

# Order statuses (lower case) to lifecycle stage.
LIFECYCLE_STAGES = [
    (["delivered"], "Completed"),
    (["shipped", "processing", "approved", "invoiced"], "In Progress"),
    (["canceled"], "Canceled"),
    (["unavailable"], "Failed"),
]

# Order statuses (upper case) to stage and outcome.
ORDER_STAGES = [
    (["DELIVERED"], "Completed"),
    (["SHIPPED"], "In Transit"),
    (["CANCELED"], "Canceled"),
    (["PROCESSING", "INVOICED", "APPROVED"], "Processing"),
    (["CREATED", "UNAVAILABLE"], "Pending"),
]
ORDER_OUTCOMES = [(["DELIVERED"], "Success"), (["CANCELED"], "Failed")]

# Product category codes to category group.
CATEGORY_GROUPS = [
    (["saude_beleza", "relogios_presentes", "bebes", "perfumaria"], "Personal Care"),
    (["esporte_lazer", "brinquedos", "livros_interesse_geral", "musica"], "Leisure & Entertainment"),
    (["informatica_acessorios", "eletronicos", "telefonia", "telefonia_fixa"], "Technology"),
    (["eletrodomesticos", "eletrodomesticos_2", "moveis_decoracao", "utilidades_domesticas",
      "ferramentas_jardim"], "Home & Garden"),
    (["automotivo", "ferramentas_construcao", "industria_comercio_e_negocios"], "Industrial & Automotive"),
]

# Payment types to (category, processing type).
PAYMENT_CLASSES = [
    (["CREDIT_CARD", "DEBIT_CARD"], "Digital Payment", "Instant"),
    (["BOLETO"], "Bank Transfer", "Delayed"),
    (["VOUCHER"], "Promotional Payment", "Instant"),
]

# Fixed-date Brazilian holidays: (month, day, name).
HOLIDAYS = [
    (1, 1, "New Year"),
    (9, 7, "Independence Day"),
    (10, 12, "Our Lady of Aparecida"),
    (11, 2, "All Souls Day"),
    (11, 15, "Proclamation of Republic"),
    (12, 25, "Christmas"),
]

# Months to shopping season.
SHOPPING_SEASONS = [
    ([11], "Black Friday Season"),
    ([12], "Christmas Season"),
    ([1, 2], "New Year Season"),
    ([6, 7], "Winter Sale Season"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def state_region(state) -> Column:
    return map_values(state, REGIONS, "Unknown")


def customer_market_tier(state) -> Column:
    return map_values(state, CUSTOMER_MARKET_TIERS, "Emerging Markets")


def seller_market_tier(state) -> Column:
    return map_values(state, SELLER_MARKET_TIERS, "Tier 3 Market")


def delivery_zone(state) -> Column:
    return map_values(state, DELIVERY_ZONES, "Standard Delivery Zone")


def logistics_zone(state) -> Column:
    return map_values(state, LOGISTICS_ZONES, "Other Regions")


def metropolitan_area(lat, lng) -> Column:
    la, ln = _col(lat), _col(lng)
    return first_match([(la.between(*lat_r) & ln.between(*lng_r), label)
                        for label, lat_r, lng_r in METRO_BOXES], "Other Areas")


def coordinate_attribute(source, index: int) -> Column:
    """Attribute ``index`` (1 confidence, 2 description, 3 quality) of a coordinate source."""
    s = _col(source)
    return first_match([(s == row[0], row[index]) for row in COORDINATE_CONFIDENCE], NO_COORDINATES[index])


def confidence_attribute(confidence, index: int) -> Column:
    """Attribute ``index`` (2 description, 3 quality) of a confidence level."""
    c = _col(confidence)
    return first_match([(c == row[1], row[index]) for row in COORDINATE_CONFIDENCE], NO_COORDINATES[index])


def lifecycle_stage(status_lower) -> Column:
    return map_values(status_lower, LIFECYCLE_STAGES, "Other")


def delivery_performance(delivered, estimated) -> Column:
    d, e = _col(delivered), _col(estimated)
    return first_match([(d.isNull() | e.isNull(), "Unknown"), (d <= e, "On Time")], "Late")


def sequence_quality(*flags) -> Column:
    total = sum((_col(f) for f in flags), F.lit(0))
    return first_match([(total == len(flags), "High"), (total == len(flags) - 1, "Medium")], "Low")


def order_stage(status) -> Column:
    return map_values(status, ORDER_STAGES, "Other")


def order_outcome(status) -> Column:
    return map_values(status, ORDER_OUTCOMES, "In Progress")


def delivery_speed_category(days) -> Column:
    return bucketize(days, [(0, "On Time"), (5, "Slightly Late"), (15, "Late")], "Very Late")


def approval_speed_category(hours) -> Column:
    return bucketize(hours, [(24, "Fast Approval"), (72, "Standard Approval")], "Slow Approval")


def product_size_category(weight, length, height, width) -> Column:
    w, l_, h, d = (_col(x) for x in (weight, length, height, width))
    limits = [((100, 20, 10, 15), "small"), ((1000, 50, 30, 40), "medium"), ((5000, 100, 60, 80), "large")]
    rules = [(w.isNull() | l_.isNull() | h.isNull() | d.isNull(), "unknown")]
    rules += [((w <= a) & (l_ <= b) & (h <= c) & (d <= e), label) for (a, b, c, e), label in limits]
    return first_match(rules, "extra_large")


def description_quality(name_len, desc_len) -> Column:
    n, d = _col(name_len), _col(desc_len)
    total = F.coalesce(n, F.lit(0)) + F.coalesce(d, F.lit(0))
    return first_match([(n.isNull() & d.isNull(), "no_description"), (total < 50, "poor"), (total < 200, "good")],
                       "excellent")


def weight_band(weight) -> Column:
    return bucketize(weight, [(100, "Very Light"), (500, "Light"), (1000, "Medium"), (5000, "Heavy")],
                     "Very Heavy", null_label="Unknown")


def volume_band(volume) -> Column:
    return bucketize(volume, [(1e3, "Very Small"), (1e4, "Small"), (1e5, "Medium"), (1e6, "Large")],
                     "Very Large", null_label="Unknown")


def photo_richness(photos) -> Column:
    p = _col(photos)
    return first_match([(p == 0, "No Photos"), (p <= 2, "Few Photos"), (p <= 5, "Good Photos")], "Rich Photos")


def photo_quality_tier(photos) -> Column:
    p = _col(photos)
    return first_match([(p >= 5, "High"), (p >= 2, "Medium")], "Low")


def weight_tier(weight) -> Column:
    w = _col(weight)
    return first_match([(w >= 5000, "Heavy"), (w >= 1000, "Medium"), (w >= 100, "Light")], "Very Light")


def category_group(category) -> Column:
    return map_values(category, CATEGORY_GROUPS, "Other")


def content_quality(name_len, desc_len, photos) -> Column:
    n, d, p = _col(name_len), _col(desc_len), _col(photos)
    return first_match([((n > 0) & (d > 0) & (p > 0), "Complete"), ((n > 0) & (p > 0), "Good"), (n > 0, "Basic")],
                       "Incomplete")


def payment_category(ptype) -> Column:
    return map_values(ptype, [(codes, cat) for codes, cat, _ in PAYMENT_CLASSES], "Other Payment")


def payment_processing_type(ptype) -> Column:
    return map_values(ptype, [(codes, proc) for codes, _, proc in PAYMENT_CLASSES], "Unknown")


def review_sentiment(score) -> Column:
    s = _col(score)
    return first_match([(s >= 4, "Positive"), (s == 3, "Neutral"), (s <= 2, "Negative")], "Unknown")


def review_category(score) -> Column:
    s = _col(score)
    names = [(5, "Excellent"), (4, "Good"), (3, "Average"), (2, "Poor"), (1, "Terrible")]
    return first_match([(s == v, label) for v, label in names], "No Rating")


def comment_type(title, message) -> Column:
    return first_match([(_col(title).isNotNull() | _col(message).isNotNull(), "Has Comments")], "Score Only")


def response_status(answer) -> Column:
    return first_match([(_col(answer).isNotNull(), "Answered")], "Not Answered")


def comment_detail_level(message) -> Column:
    n = F.char_length(_col(message))
    return first_match([(n > 50, "Detailed"), (n > 10, "Brief")], "Minimal")


def quarter_name(month) -> Column:
    return F.concat(F.lit("Q"), F.ceil(_col(month) / 3).cast("string"))


def weekday_indicator(day_of_week) -> Column:
    return first_match([(_col(day_of_week).isin(1, 7), "Weekend")], "Weekday")


def brazilian_holiday(month, day) -> Column:
    m, d = _col(month), _col(day)
    return first_match([((m == mm) & (d == dd), name) for mm, dd, name in HOLIDAYS], None)


def shopping_season(month) -> Column:
    return map_values(month, SHOPPING_SEASONS, "Regular Season")


def product_quality_level(product_id, category, flags) -> Column:
    """'High' with id and category and every measurement flag 1 (NULL as 1), 'Medium' with id and
    category, else 'Low'."""
    present = _col(product_id).isNotNull() & _col(category).isNotNull()
    ok = sum((F.coalesce(_col(f), F.lit(1)) for f in flags), F.lit(0)) == len(flags)
    return first_match([(present & ok, "High"), (present, "Medium")], "Low")
