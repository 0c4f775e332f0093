SELECT h::INT AS high_threshold, m::INT AS medium_threshold FROM range(5, 10) a(h) JOIN range(2, 6) b(m) ON m < h
