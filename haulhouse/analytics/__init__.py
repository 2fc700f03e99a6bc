"""Fleet, schedule, cost, cargo and customer analytics that supplement the six reports."""
