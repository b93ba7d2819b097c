SELECT * FROM ({phone_mart})
