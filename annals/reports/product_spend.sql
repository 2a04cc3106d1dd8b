WITH named AS (
    SELECT *, list_distinct(list_transform([product_name_1, product_name_2, product_name_3],
                                           lambda p: nullif(upper(trim(p)), ''))) AS products
    FROM general
)
SELECT year, product, count(*) AS payments, count(DISTINCT profile_id) AS recipients,
       @total(amount) AS associated_total,
       coalesce(fsum(amount::DOUBLE / greatest(len(products), 1)), 0) AS allocated_total
FROM (SELECT *, unnest(IF(len(products) = 0, [NULL], products)) AS product FROM named)
GROUP BY ALL
