{{daily_new_policies}}
