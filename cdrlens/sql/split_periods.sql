SELECT slot, period FROM split
