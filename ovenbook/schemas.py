"""Schemas for the jobs' input tables."""

SALES_TYPES = {
    "order_id": "bigint",
    "order_date": "string",
    "order_time": "string",
    "pizza_name": "string",
    "quantity": "int",
    "price": "double",
}
SALES_COLUMNS = tuple(SALES_TYPES)

SALES_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SALES_TYPES.items()
)
UPLOADS_SCHEMA = f"upload_id bigint, received_at timestamp_ntz, {SALES_SCHEMA}"
CATEGORIES_SCHEMA = "pizza_name string, category string"
INGREDIENTS_SCHEMA = "pizza_name string, ingredients array<string>"

# Sort key for uploads of the same order. The highest version supersedes the others.
VERSION_COLUMNS = ("received_at", "upload_id")

# The width, in characters, of both columns of the relational category table.
CATEGORY_TEXT_WIDTH = 50

TABLE_SCHEMAS = {
    "pizza_sales": SALES_SCHEMA,
    "sales_csv_lines": "file_name string, line_no bigint, line_text string",
    "sales_uploads": UPLOADS_SCHEMA,
    "pizza_categories": CATEGORIES_SCHEMA,
    "pizza_ingredients": INGREDIENTS_SCHEMA,
    "ingredient_files": "file_name string, received_at timestamp_ntz, json_text string",
    "category_loads": f"load_id bigint, loaded_at timestamp_ntz, {CATEGORIES_SCHEMA}",
    "question_requests": (
        "request_id bigint, question string, pizza_name string, "
        "start_date date, end_date date, order_time string"
    ),
}
STAGED_TABLES = ("pizza_sales", "pizza_categories", "pizza_ingredients")
