"""Names of the warehouse tables shared by multiple jobs."""

BRONZE_EVENTS = "bronze_clickstream"
BRONZE_PRODUCTS = "bronze_products"
BRONZE_PROFILES = "bronze_customer_profiles"
SILVER_EVENTS = "silver_clickstream_enriched"
GOLD_INTEREST = "gold_category_interest"
GOLD_CATALOG = "gold_product_catalog"
PRODUCT_INDEX = "product_index"
CUSTOMER_CONTEXT = "gold_customer_context"
REPLY_LOG = "reply_log"
ERASED_CUSTOMERS = "erased_customers"
