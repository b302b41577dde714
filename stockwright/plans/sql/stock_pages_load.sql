-- uses: stock_records
SELECT download_id, record_no, code, branch_id, available, problem FROM stock_records
