-- Categories after the rules on general purchases.
SELECT ledger_id, line_id, district_id, fiscal_year, u_object, total, subcode FROM rows_general_purchases
