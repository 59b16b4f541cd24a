"""Jobs that store call scores and derive other tables from them."""
