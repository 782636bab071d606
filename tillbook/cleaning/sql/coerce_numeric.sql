WITH raw AS (FROM raw_order_lines),
     typed AS (SELECT * REPLACE ({{ cleaning/typed_numbers }}) FROM ({{ cleaning/field_values }}))
SELECT {{ cleaning/amounts_as_doubles }} FROM (SELECT {{ cleaning/without_values }} FROM typed)
