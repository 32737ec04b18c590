SELECT row_seq, sale_date, quantity, discount_per_unit, sales_amount, is_valid FROM typed_sales
