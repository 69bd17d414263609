WITH
-- The fields of an order file line: position, name, type and, for text, the greatest length.
declared(position, column_name, kind, max_length) AS (
    VALUES
        (1, 'payment_type', 'TEXT', 20),
        (2, 'days_for_shipping_real', 'INT', NULL),
        (3, 'days_for_shipment_scheduled', 'INT', NULL),
        (4, 'benefit_per_order', 'DECIMAL(12,2)', NULL),
        (5, 'sales_per_customer', 'DECIMAL(12,2)', NULL),
        (6, 'delivery_status', 'TEXT', 30),
        (7, 'late_delivery_risk', 'TINYINT', NULL),
        (8, 'category_id', 'INT', NULL),
        (9, 'category_name', 'TEXT', 100),
        (10, 'customer_city', 'TEXT', 100),
        (11, 'customer_country', 'TEXT', 100),
        (12, 'customer_email', 'TEXT', 100),
        (13, 'customer_fname', 'TEXT', 100),
        (14, 'customer_id', 'BIGINT', NULL),
        (15, 'customer_lname', 'TEXT', 100),
        (16, 'customer_password', 'TEXT', 100),
        (17, 'customer_segment', 'TEXT', 30),
        (18, 'customer_state', 'TEXT', 50),
        (19, 'customer_street', 'TEXT', 150),
        (20, 'customer_zipcode', 'TEXT', 20),
        (21, 'department_id', 'INT', NULL),
        (22, 'department_name', 'TEXT', 100),
        (23, 'latitude', 'DECIMAL(9,6)', NULL),
        (24, 'longitude', 'DECIMAL(9,6)', NULL),
        (25, 'market', 'TEXT', 50),
        (26, 'order_city', 'TEXT', 100),
        (27, 'order_country', 'TEXT', 100),
        (28, 'order_customer_id', 'BIGINT', NULL),
        (29, 'order_date', 'TEXT', 30),
        (30, 'order_id', 'BIGINT', NULL),
        (31, 'order_item_cardprod_id', 'BIGINT', NULL),
        (32, 'order_item_discount', 'DECIMAL(12,2)', NULL),
        (33, 'order_item_discount_rate', 'DECIMAL(6,4)', NULL),
        (34, 'order_item_id', 'BIGINT', NULL),
        (35, 'order_item_product_price', 'DECIMAL(12,2)', NULL),
        (36, 'order_item_profit_ratio', 'DECIMAL(8,4)', NULL),
        (37, 'order_item_quantity', 'INT', NULL),
        (38, 'sales', 'DECIMAL(12,2)', NULL),
        (39, 'order_item_total', 'DECIMAL(12,2)', NULL),
        (40, 'order_profit_per_order', 'DECIMAL(12,2)', NULL),
        (41, 'order_region', 'TEXT', 50),
        (42, 'order_state', 'TEXT', 50),
        (43, 'order_status', 'TEXT', 30),
        (44, 'order_zipcode', 'TEXT', 20),
        (45, 'product_card_id', 'BIGINT', NULL),
        (46, 'product_category_id', 'INT', NULL),
        (47, 'product_description', 'TEXT', 500),
        (48, 'product_image', 'TEXT', 300),
        (49, 'product_name', 'TEXT', 200),
        (50, 'product_price', 'DECIMAL(12,2)', NULL),
        (51, 'product_status', 'TINYINT', NULL),
        (52, 'shipping_date', 'TEXT', 30),
        (53, 'shipping_mode', 'TEXT', 30)
),
-- In Latin-1, each byte is the code point of its character.
decoded AS (
    SELECT line_id, file_name, line_no,
        regexp_replace(coalesce(array_to_string(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''
        ), ''), '\r\z', '') AS content
    FROM order_file_lines
),
data_lines AS (
    SELECT line_id, file_name,
        regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields,
        len(raw_fields) = 53 AND array_to_string(raw_fields, ',') = content AS is_well_formed,
        [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '\N')
            FOR field IN raw_fields] AS fields
    FROM decoded
    WHERE line_no <> 1 AND content <> ''
),
field_problems AS (
    SELECT line_id, '*' AS column_name, file_name, 'bad_layout' AS problem
    FROM data_lines
    WHERE NOT is_well_formed
    UNION ALL
    SELECT line_id, column_name, file_name,
        CASE
            WHEN kind = 'TEXT' THEN if(length(field) > max_length, 'too_long', NULL)
            WHEN NOT regexp_full_match(field, if(kind LIKE 'DEC%', '-?\d+(\.\d+)?', '-?\d+'))
                THEN 'not_a_number'
            WHEN CASE kind
                WHEN 'INT' THEN try_cast(field AS INT) IS NULL
                WHEN 'DECIMAL(12,2)' THEN try_cast(field AS DECIMAL(12,2)) IS NULL
                WHEN 'TINYINT' THEN try_cast(field AS TINYINT) IS NULL
                WHEN 'BIGINT' THEN try_cast(field AS BIGINT) IS NULL
                WHEN 'DECIMAL(9,6)' THEN try_cast(field AS DECIMAL(9,6)) IS NULL
                WHEN 'DECIMAL(6,4)' THEN try_cast(field AS DECIMAL(6,4)) IS NULL
                WHEN 'DECIMAL(8,4)' THEN try_cast(field AS DECIMAL(8,4)) IS NULL
            END THEN 'out_of_range'
        END AS problem
    FROM (
        SELECT line_id, file_name, unnest(fields) AS field, unnest(range(1, 54)) AS position
        FROM data_lines
        WHERE is_well_formed
    )
    JOIN declared USING (position)
    WHERE field <> '' AND problem IS NOT NULL
),
accepted_lines AS (
    SELECT
        line_id,
        fields[1] AS payment_type,
        try_cast(fields[2] AS INT) AS days_for_shipping_real,
        try_cast(fields[3] AS INT) AS days_for_shipment_scheduled,
        try_cast(fields[4] AS DECIMAL(12,2)) AS benefit_per_order,
        try_cast(fields[5] AS DECIMAL(12,2)) AS sales_per_customer,
        fields[6] AS delivery_status,
        try_cast(fields[7] AS TINYINT) AS late_delivery_risk,
        try_cast(fields[8] AS INT) AS category_id,
        fields[9] AS category_name,
        fields[10] AS customer_city,
        fields[11] AS customer_country,
        fields[12] AS customer_email,
        fields[13] AS customer_fname,
        try_cast(fields[14] AS BIGINT) AS customer_id,
        fields[15] AS customer_lname,
        fields[16] AS customer_password,
        fields[17] AS customer_segment,
        fields[18] AS customer_state,
        fields[19] AS customer_street,
        fields[20] AS customer_zipcode,
        try_cast(fields[21] AS INT) AS department_id,
        fields[22] AS department_name,
        try_cast(fields[23] AS DECIMAL(9,6)) AS latitude,
        try_cast(fields[24] AS DECIMAL(9,6)) AS longitude,
        fields[25] AS market,
        fields[26] AS order_city,
        fields[27] AS order_country,
        try_cast(fields[28] AS BIGINT) AS order_customer_id,
        fields[29] AS order_date,
        try_cast(fields[30] AS BIGINT) AS order_id,
        try_cast(fields[31] AS BIGINT) AS order_item_cardprod_id,
        try_cast(fields[32] AS DECIMAL(12,2)) AS order_item_discount,
        try_cast(fields[33] AS DECIMAL(6,4)) AS order_item_discount_rate,
        try_cast(fields[34] AS BIGINT) AS order_item_id,
        try_cast(fields[35] AS DECIMAL(12,2)) AS order_item_product_price,
        try_cast(fields[36] AS DECIMAL(8,4)) AS order_item_profit_ratio,
        try_cast(fields[37] AS INT) AS order_item_quantity,
        try_cast(fields[38] AS DECIMAL(12,2)) AS sales,
        try_cast(fields[39] AS DECIMAL(12,2)) AS order_item_total,
        try_cast(fields[40] AS DECIMAL(12,2)) AS order_profit_per_order,
        fields[41] AS order_region,
        fields[42] AS order_state,
        fields[43] AS order_status,
        fields[44] AS order_zipcode,
        try_cast(fields[45] AS BIGINT) AS product_card_id,
        try_cast(fields[46] AS INT) AS product_category_id,
        fields[47] AS product_description,
        fields[48] AS product_image,
        fields[49] AS product_name,
        try_cast(fields[50] AS DECIMAL(12,2)) AS product_price,
        try_cast(fields[51] AS TINYINT) AS product_status,
        fields[52] AS shipping_date,
        fields[53] AS shipping_mode
    FROM data_lines
    ANTI JOIN field_problems USING (line_id)
),
dated_file_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
             AND order_date NOT LIKE '%/0000 %'
             THEN try_strptime(order_date, '%m/%d/%Y %H:%M')::DATE END AS order_day,
        CASE WHEN regexp_full_match(shipping_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
             AND shipping_date NOT LIKE '%/0000 %'
             THEN try_strptime(shipping_date, '%m/%d/%Y %H:%M')::DATE END AS ship_day
    FROM accepted_lines
)
