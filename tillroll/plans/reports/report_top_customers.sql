SELECT * FROM top_ten_report
