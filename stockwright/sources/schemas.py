"""The fixed schema of each input table."""

SCHEMAS = {
    # The daily catalogue export, one row per SKU.
    "products": """
        code string, product_name string, brand string, stock_control string, style_code string,
        supplier string, supplier_code string, supplier_stock string,
        retail_price double, wholesale_price double, cost_price double, landed_cost double,
        cost_usd double, cost_cny double, cost_aud double, cost_eur double,
        special_price double, special_start timestamp_ntz, special_days int,
        rebate double, scan_value double, scan_end timestamp_ntz,
        soh double, stock_avail double, incoming double,
        name_promo string, description_promo string, stock_status_out string,
        stock_status_custom string, custom_badge string, option1 string, description string,
        comparison_name string, competitor_url string""",
    # Sales order lines. There is no primary key, and a negative quantity is a return.
    "so_lines": """
        order_ref string, created_at timestamp_ntz, branch string, freight string,
        item_code string, item_name string, qty double, qty_moved double,
        unit_price double, discount double""",
    # Purchase order lines; received_at is null until a line is fully received.
    "po_lines": """
        po_ref string, created_at timestamp_ntz, received_at timestamp_ntz,
        item_code string, item_name string, qty double, qty_moved double""",
    # The order screen export, with raw HTML markup and dates as strings.
    "order_list": """
        order_ref string, status_html string, created_text string, stage string,
        total_incl double, invoice_no string, invoice string, paid_html string, company string,
        customer_name string, dispatched_text string, item_count string, sales_creator string,
        internal_comments string""",
    # Orders from the order service. A line's option2 is a hand-entered purchase order reference.
    "sales_orders": """
        order_id bigint, order_ref string, status string, stage string, first_name string,
        last_name string, company string, internal_comments string, created_at timestamp_ntz,
        delivery_eta timestamp_ntz, dispatched_at timestamp_ntz,
        branch_id bigint, distribution_branch_id bigint,
        line_items array<struct<
            line_id bigint, transaction_id bigint, code string, item_name string,
            qty double, qty_shipped double, holding_qty double,
            option1 string, option2 string, option3 string, line_comments string>>""",
    "purchase_orders": """
        po_id bigint, po_ref string, status string, stage string,
        arrival_eta timestamp_ntz, received_at timestamp_ntz,
        line_items array<struct<code string, item_name string, qty double>>""",
    # Products from the product service, each with its SKUs.
    "product_options": """
        product_id bigint, product_name string, status string,
        sku_options array<struct<
            option_id bigint, product_id bigint, code string,
            stock_on_hand double, stock_available double>>""",
    "branch_stock": """
        code string, product_name string, branch_id bigint, branch_name string,
        available double""",
    # Bills of materials. A component may itself be a kit.
    "kits": """
        kit_id bigint,
        product struct<
            product_id bigint, code string, kit_name string,
            components array<struct<
                component_id bigint, product_id bigint, code string, item_name string,
                qty double>>>""",
    # The suppliers' daily stock files, with cell values as raw strings.
    "supplier_feeds": """
        supplier string, feed_date date, layout int, stock_code string, item_name string,
        brand string, quantity string""",
    # Every fetched document; body is null when the fetch failed.
    "downloads": """
        download_id bigint, kind string, url string, fetched_at timestamp_ntz, shop string,
        page_offset int, watch_code string, body string""",
    # Manually maintained lookup lists, identified by list_name.
    "lookups": """
        list_name string, entry string, detail string, turn_months int, branch_id bigint""",
    # Raw files before ingestion; body is null when the transfer failed.
    "landed_files": """
        file_id bigint, dataset string, path string, landed_at timestamp_ntz, body string""",
}

# The required column of each exported table, and the tables in which it is also a unique key.
REQUIRED_COLUMNS = {
    "products": "code",
    "so_lines": "order_ref",
    "po_lines": "po_ref",
    "order_list": "order_ref",
    "sales_orders": "order_id",
    "purchase_orders": "po_id",
    "product_options": "product_id",
    "branch_stock": "branch_id",
    "kits": "kit_id",
}
UNIQUE_KEY_TABLES = (
    "products",
    "sales_orders",
    "purchase_orders",
    "product_options",
    "kits",
)
