SELECT cust_id, name, city, phone, file_id, rec_no FROM newest_uploads WHERE table_name = 'customers'
