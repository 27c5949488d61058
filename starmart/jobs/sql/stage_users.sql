SELECT * EXCLUDE (friends, elite) FROM dated_users
