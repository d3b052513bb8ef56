{{customer_360}}
