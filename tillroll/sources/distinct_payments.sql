-- Each payment attempt once, however often it was sent.
SELECT DISTINCT * EXCLUDE (file_month) FROM shop_payments
