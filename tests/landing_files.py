"""Hand-written landing files and their expected interest scores. All customer data is synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from tests.helpers import at

PRODUCTS_CSV = """\
product_id,product_name,category,subcategory,brand,price
p_00001,Acme Wide Leg,denim,Wide Leg,Acme,59.9
p_00002,Birch Polo,tops,Polo,Birch,1234.5
p_00003,Plain Boots,footwear,Boots,,
"""
PROFILES_CSV = """\
customer_id,email,first_name,last_name,signup_date,loyalty_tier,total_purchases,ltv,last_purchase_date
c_00001,ann@a.example,Ann,Ash,2022-01-31,gold,3,120.5,
"""
EVENTS_HEADER = "event_id,customer_id,session_id,event_type,product_id,category,timestamp,duration_seconds\n"
FIRST_EVENTS = """\
e_1,c_00001,s,view,p_00001,denim,2024-01-30 10:00:00,30
e_2,c_00001,s,add_to_cart,p_00001,denim,2024-01-30 11:00:00,0
e_3,c_00001,s,wishlist,p_00002,tops,2024-01-29 00:00:00,0
e_4,c_00001,s,view,p_00002,tops,2024-01-28 23:59:59,90
"""
LATER_EVENTS = """\
e_5,c_00001,s,search,p_99999,footwear,2024-01-30 12:00:00,0
e_6,c_00002,s,view,p_00003,footwear,2024-01-30 09:00:00,
e_7,c_00002,s,click,p_00001,tops,junk,0
e_8,c_00002,s,share,p_00002,tops,2024-02-01 00:00:00,0
"""
EXPECTED_RANKED_INTEREST = [
    ("c_00001", "denim", 6.5, 2, at("30 11:00"), 1),
    ("c_00001", "tops", 6.5, 2, at("29 00:00"), 1),
    ("c_00001", "footwear", 3.0, 1, at("30 12:00"), 3),
    ("c_00002", "tops", 3.0, 2, datetime(2024, 2, 1), 1),
    ("c_00002", "footwear", None, 1, at("30 09:00"), 2),
]


def write_landing(landing_dir: Path) -> Path:
    landing_dir.mkdir()
    (landing_dir / "products_catalog.csv").write_text(PRODUCTS_CSV)
    (landing_dir / "customer_profiles.csv").write_text(PROFILES_CSV)
    (landing_dir / "clickstream_events.csv").write_text(EVENTS_HEADER + FIRST_EVENTS)
    (landing_dir / "clickstream_events.jsonl").write_text('{"event_id": "e_1"}\n')
    return landing_dir


def land_later_events(landing_dir: Path) -> None:
    (landing_dir / "clickstream_events_2.csv").write_text(EVENTS_HEADER + LATER_EVENTS)
