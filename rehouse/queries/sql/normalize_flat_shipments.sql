SELECT DISTINCT rec_seq, ship_no, postcode, city, province, carrier, carrier_nm FROM stg_shipments
