SELECT DISTINCT *
FROM (
    UNPIVOT (SELECT region, abc_class FROM {inventory_health})
    ON region, abc_class INTO NAME column_name VALUE value
)
